"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the tables it needs, composes operators into one lazy
plan and returns the resulting DataFrame; jobs with side effects write
to a lake root they are given (or a fresh folder under the session's
shared checkpoint folder) and return what they wrote.
"""
