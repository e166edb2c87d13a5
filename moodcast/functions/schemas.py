"""Declared Spark schemas for raw documents, payload bodies and lake layers.

Inference costs a scan and fails on optional fields that no file carries,
so every reader uses one of these superset schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()

# The thirteen audio attributes carried by every chart track.
FEATURE_FIELDS = [
    ("danceability", D), ("energy", D), ("key", I), ("loudness", D), ("mode", I),
    ("speechiness", D), ("acousticness", D), ("instrumentalness", D), ("liveness", D),
    ("valence", D), ("tempo", D), ("duration_ms", L), ("time_signature", I),
]
FEATURES = [name for name, _ in FEATURE_FIELDS]

# Features cleaned by the default profile: null to 0, then clamped to [0, 1].
UNIT_FEATURES = ["danceability", "energy", "speechiness", "acousticness",
                 "instrumentalness", "liveness", "valence"]

# Features imputed by the neutral profile: null to 0.5, no clamp.
NEUTRAL_FEATURES = ["danceability", "energy", "valence"]

# The eight daily weather measures of a forecast day.
WEATHER_FIELDS = [
    ("temp_avg", D), ("temp_min", D), ("temp_max", D), ("humidity_avg", D),
    ("clouds_avg", D), ("wind_speed_avg", D), ("total_rain_3h", D), ("is_rainy", B),
]
WEATHER = [name for name, _ in WEATHER_FIELDS]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHART_TRACK = _struct([("track_id", S), ("name", S), ("artists", T.ArrayType(S)),
                       ("lastfm_listeners", L)] + FEATURE_FIELDS)

# Raw chart document: one object per landed <region>.json file.
RAW_CHART = _struct([
    ("region", S), ("fetch_date", S), ("fetched_at", S), ("track_count", I),
    ("tracks", T.ArrayType(CHART_TRACK)),
    ("country", S), ("city", S), ("country_name", S), ("source", S), ("weather_mood", S),
])

FORECAST_DAY = _struct([("date", S)] + WEATHER_FIELDS)

CURRENT_OBS = _struct([
    ("dt", L), ("temp", D), ("feels_like", D), ("pressure", D), ("humidity", D),
    ("wind_speed", D), ("wind_deg", D), ("clouds", D),
    ("weather", T.ArrayType(_struct([("id", I), ("main", S), ("description", S), ("icon", S)]))),
    ("rain", D),
])

CURRENT = _struct([("lat", D), ("lon", D), ("timezone", I), ("data", T.ArrayType(CURRENT_OBS))])

# Raw weather document: one per city and fetch.
RAW_WEATHER = _struct([
    ("city", S), ("country", S), ("region", S), ("lat", D), ("lon", D),
    ("fetch_date", S), ("fetched_at", S), ("forecast_daily", T.ArrayType(FORECAST_DAY)),
    ("source", S), ("current", CURRENT),
])

# --- API payload bodies (only the fields that are decoded) ---------------------

FORECAST_BODY = _struct([
    ("list", T.ArrayType(_struct([
        ("dt", L),
        ("main", _struct([("temp", D), ("humidity", D)])),
        ("clouds", _struct([("all", D)])),
        ("wind", _struct([("speed", D)])),
        ("rain", _struct([("3h", D)])),
        ("weather", T.ArrayType(_struct([("id", I)]))),
    ]))),
])

CURRENT_BODY = _struct([
    ("coord", _struct([("lat", D), ("lon", D)])),
    ("dt", L), ("timezone", I),
    ("main", _struct([("temp", D), ("feels_like", D), ("pressure", D), ("humidity", D)])),
    ("wind", _struct([("speed", D), ("deg", D)])),
    ("clouds", _struct([("all", D)])),
    ("rain", _struct([("1h", D)])),
])

ARCHIVE_DAILY_FIELDS = ["temperature_2m_mean", "temperature_2m_min", "temperature_2m_max",
                        "relative_humidity_2m_mean", "cloud_cover_mean", "wind_speed_10m_mean",
                        "precipitation_sum"]

ARCHIVE_BODY = _struct([
    ("daily", _struct([(f, T.ArrayType(D)) for f in ARCHIVE_DAILY_FIELDS] + [("time", T.ArrayType(S))])),
])

TOP_TRACKS_BODY = _struct([
    ("tracks", _struct([("track", T.ArrayType(_struct([
        ("name", S), ("artist", _struct([("name", S)])), ("listeners", S),
    ])))])),
])

PLAYLIST_BODY = _struct([
    ("items", T.ArrayType(_struct([("track", _struct([
        ("id", S), ("name", S), ("artists", T.ArrayType(_struct([("name", S)]))),
    ]))]))),
    ("next", S),
])

AUDIO_FEATURES_BODY = _struct([
    ("audio_features", T.ArrayType(_struct([("id", S)] + FEATURE_FIELDS))),
])

# The top-level field each payload source cannot do without.
REQUIRED_FIELD = {
    "forecast": "list",
    "current": "main",
    "archive": "daily",
    "top_tracks": "tracks",
    "playlist": "items",
    "audio_features": "audio_features",
}
