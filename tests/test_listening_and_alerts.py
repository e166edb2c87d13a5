"""Songs of rainy days, regions with like taste and gloom alerts against direct Python versions."""

import collections
import datetime
import itertools
import math
import random

import pytest

from moodcast.operators import levels, listening, stats
from moodcast.plans import charts, studies
from moodcast.streaming import alerts
from tests.helpers import same_value


def _adjusted(values):
    order = sorted(range(len(values)), key=lambda i: -values[i])
    least, out = 1.0, [0.0] * len(values)
    for place, i in zip(range(len(values), 0, -1), order, strict=True):
        least = min(least, values[i] * len(values) / place)
        out[i] = least
    return out


def test_adjusted_p_values(spark, monkeypatch):
    monkeypatch.setattr(stats, "STRETCH_BITS", 4)
    rng = random.Random(3)
    values = [rng.choice([0.01, 0.5, rng.random() ** 3]) for _ in range(300)]
    rows = [*enumerate(values), (-1, None)]
    got = {r.id: r.q for r in stats.false_discovery_rate(spark.createDataFrame(rows, "id int, p double")).collect()}
    assert got.pop(-1) is None and got == pytest.approx(dict(enumerate(_adjusted(values))))
    assert stats.false_discovery_rate(spark.createDataFrame([], "id int, p double")).count() == 0


def _rain_statistics(tracks, tags):
    observed = {(r.region, r.fetch_date): r.tag == "[RAIN]" for r in tags if r.source == "spotify" and r.region != "global" and r.tag != "[NO WX]"}
    songs = collections.defaultdict(set)
    for r in tracks:
        if r.track_id is not None and (r.region, r.fetch_date) in observed:
            songs[r.track_id].add((r.region, r.fetch_date))
    out = {}
    for song, present in songs.items():
        over = under = excess = variance = 0.0
        for region in {r for r, _ in observed}:
            table = collections.Counter((rainy, key in present) for key, rainy in observed.items() if key[0] == region)
            a, b, c, d = (table[k] for k in ((True, True), (True, False), (False, True), (False, False)))
            n = a + b + c + d
            over, under = over + a * d / n, under + b * c / n
            if n > 1:
                excess += a - (a + b) * (a + c) / n
                variance += (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))
        p = math.erfc(math.sqrt(excess**2 / variance / 2)) if variance else None
        out[song] = (sum(observed[x] for x in present), sum(not observed[x] for x in present), over / under if under else None, p)
    return out


def test_rainy_day_songs_equal_tables_by_region(spark, sf001):
    tracks = charts.charts.format_charts(charts.tables.chart_entries(spark, sf001), source="spotify").collect()
    expected = _rain_statistics(tracks, charts.tag_weather_mood(spark, sf001).collect())
    rows = studies.rainy_day_songs(spark, sf001).collect()
    got = {r.track_id: (r.rainy_days, r.dry_days, r.odds_ratio, r.p) for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    assert all(same_value([*got[s]], [*expected[s]], 1e-9) for s in got)
    tested = [r for r in rows if r.p is not None]
    assert tested and [r.q for r in tested] == pytest.approx(_adjusted([r.p for r in tested]))
    titles = {(r.track_id, r.name) for r in tracks}
    assert all((r.track_id, r.name) in titles for r in rows)


def _taste(rows):
    days = collections.defaultdict(set)
    for region, day, song in rows:
        if song is not None and region != "global":
            days[region, song].add(day)
    regions, spread = sorted({r for r, _ in days}), collections.Counter(s for _, s in days)
    profile = {r: {s: len(d) * math.log(len(regions) / spread[s]) for (q, s), d in days.items() if q == r} for r in regions}
    length = {r: math.sqrt(sum(w * w for w in p.values())) for r, p in profile.items()}
    closest = {}
    for a in regions:
        near = [(sum(w * profile[b].get(s, 0) for s, w in profile[a].items()) / (length[a] * length[b]), b) for b in regions if b != a and length[a] * length[b]]
        best = max((round(s, 12) for s, _ in near), default=0)
        closest[a] = (min(b for s, b in near if round(s, 12) == best), best) if best > 0 else (None, None)
    group = {r: r for r in regions}
    for _, (a, (b, _)) in itertools.product(regions, closest.items()):
        if b:
            group[a] = group[b] = min(group[a], group[b])
    sizes = collections.Counter(group.values())
    return {r: (*closest[r], group[r], sizes[group[r]]) for r in regions}


def _same_taste(got, expected):
    got = {r.region: (r.closest, r.similarity, r.taste_group, r.group_size) for r in got}
    assert got.keys() == expected.keys()
    for region, (closest, similarity, *group) in expected.items():
        assert (got[region][0], [*got[region][2:]]) == (closest, group) and same_value(got[region][1], similarity, 1e-9)


def test_taste_groups_equal_all_pairs(spark, sf0001):
    tracks = charts.charts.format_charts(charts.tables.chart_entries(spark, sf0001), source="spotify").collect()
    _same_taste(studies.taste_groups(spark, sf0001).collect(), _taste([(r.region, r.fetch_date, r.track_id) for r in tracks]))


def test_taste_of_twins_loners_and_common_songs(spark):
    # b, c and d have equal charts, x and y share one song, z has only the song that all chart, and v one of its own
    rows = [(r, 1, "everywhere") for r in "bcdxyzv"] + [(r, d, s) for r in "bcd" for d, s in ((1, "s"), (2, "s"), (2, "t"))]
    rows += [("x", 1, "u"), ("y", 3, "u"), ("v", 1, "own"), ("x", 2, None), ("global", 1, "own")]
    table = spark.createDataFrame([("spotify", *r) for r in rows], "source string, region string, fetch_date int, track_id string")
    expected = _taste(rows)
    assert expected["b"][0] == "c" and expected["d"][0] == "b" and expected["z"] == (None, None, "z", 1)
    _same_taste(listening.taste_groups(table).collect(), expected)
    assert listening.taste_groups(table.limit(0)).count() == 0


def _spells(rows, k):
    gloomy = {(r.city, r.date): r.depression_index for r in rows if r.mood_category in levels.GLOOMY}
    day, out = datetime.timedelta(days=1), set()
    for city, first in gloomy:
        if (city, first - day) not in gloomy:
            run = list(itertools.takewhile(lambda d: (city, d) in gloomy, (first + i * day for i in itertools.count())))
            if len(run) >= k:
                out.add((city, first, run[k - 1], run[-1], len(run), max(gloomy[city, d] for d in run)))
    return out


def test_only_changed_spells_give_events(spark):
    day = lambda n: datetime.date(2026, 1, 1) + datetime.timedelta(days=n)
    rng = random.Random(11)
    schema = "city string, date date, depression_index double, mood_category string"
    moods = {(c, day(n)): rng.random() for c in "abcd" for n in range(40)}
    table = lambda: spark.createDataFrame([(*key, x, "Deeply Depressed" if x > 0.3 else "Happy") for key, x in moods.items()], schema)
    handler = alerts.GloomAlerts("unused", "lastfm", 3)
    known = spark.createDataFrame([], alerts.SCHEMA)
    standing = {}
    for first, last in ((0, 39), (20, 21), (3, 3), (10, 18), (39, 39), (0, 0)):
        for c, n in itertools.product("abcd", range(first, last + 1)):
            moods[c, day(n)] = rng.random()
        for event in handler.changes(table(), known, day(first), day(last)).collect():
            key, spell = (event.city, event.first_date), tuple(event[c] for c in alerts.SPELL)
            assert (event.event == "raised") == (key not in standing)
            standing[key] = spell
            if event.event == "withdrawn":
                del standing[key]
        assert {(*k, *s) for k, s in standing.items()} == _spells(table().collect(), 3)
        known = spark.createDataFrame([(*k, *s) for k, s in standing.items()], alerts.SCHEMA)
