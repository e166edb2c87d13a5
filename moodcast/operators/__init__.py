"""DataFrame -> DataFrame operators; they read and write nothing themselves."""
