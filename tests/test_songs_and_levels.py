"""Song matching, hit origins, mood periods, drivers of change and borrowed weather against direct Python versions."""

import collections
import datetime
import itertools
import math
import random

import duckdb
import numpy as np
import pytest

from moodcast.operators import levels, nearest, songs
from moodcast.plans import combined, studies


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_similar_strings_share_a_key():
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choice("abc d") for _ in range(rng.randrange(1, 45)))
        other = list(text)
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(other) + 1)
            other[at : at + rng.randrange(2)] = rng.choice(["", "x", "a"])
        short, long = sorted((text, "".join(other)), key=len)
        if short and _edits(short, long) <= len(long) // 8:
            assert set(songs.segment_keys(short)) & set(songs.substring_keys(long)), (short, long)


def test_songs_equal_all_pairs(spark):
    rng = random.Random(7)
    titles, artists = ["Blue Monday", "Río Grande", "Thunderstruck Again Tonight", "99 Problems", "昨日", "(intro)"], ["Ana Lisa", "The Long Named Orchestra", "Ö", "U2"]

    def changed(text):
        if rng.random() < 0.6:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", "É", "7"]) + text[at + rng.randrange(2) :]
        return rng.choice([text, text.upper(), f"{text} (Live)", f"{text} - 2011 Mix", f" {text}!"])

    rows = sorted({(changed(rng.choice(titles)), changed(rng.choice(artists))) for _ in range(250)})
    forms = [(songs.compared(t, title=True), songs.compared(a)) for t, a in rows]
    digits = lambda s: [c for c in s if c.isdecimal()]
    close = lambda a, b: digits(a) == digits(b) and _edits(a, b) <= max(len(a), len(b)) // 8
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if group[i] != group[j] and close(forms[i][0], forms[j][0]) and close(forms[i][1], forms[j][1]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    got = {(r.title, r.artist): r.song for r in songs.same_songs(spark.createDataFrame(rows, "title string, artist string")).collect()}
    both = {(g, got[row]) for g, row in zip(group, rows, strict=True)}
    assert len(got) == len(rows) and len(both) == len({g for g, _ in both}) == len({s for _, s in both}) < len(rows)


def test_titles_are_compared_without_additions():
    assert songs.compared("Çа va (Remix) [Live] - 2011", title=True) == "cа va"
    assert songs.compared("(intro)", title=True) == "(intro)" and songs.compared("A-Ha!") == "a ha"


def test_song_table_counts_every_entry(spark, sf0001):
    rows = studies.song_identities(spark, sf0001).toPandas()
    counts = duckdb.sql(f"""SELECT source, count(*) FROM (SELECT DISTINCT file_path, position, source, name, artists[1] AS artist
        FROM '{sf0001}/chart_entries.parquet') WHERE name IS NOT NULL AND artist IS NOT NULL GROUP BY 1""").fetchall()
    assert {s: rows[f"{s}_entries"].sum() for s, _ in counts} == dict(counts)
    assert not rows.duplicated(["title", "artist"]).any()
    names = set(zip(rows.song_title, rows.song_artist, strict=True))
    assert names <= set(zip(rows.title, rows.artist, strict=True))


def test_hit_origins_match_pairs_of_regions(spark, sf0001):
    starts = collections.defaultdict(dict)
    for region, song, day in duckdb.sql(f"""SELECT regexp_extract(file_path, '([^/]+)[.]json$', 1) AS region, track_id, min(regexp_extract(file_path, '[0-9]+-[0-9]+-[0-9]+')::DATE)
            FROM '{sf0001}/chart_entries.parquet' WHERE source = 'spotify' AND track_id IS NOT NULL GROUP BY ALL HAVING region <> 'global'""").fetchall():
        starts[song][region] = day
    expected = {}
    for region in {r for s in starts.values() for r in s}:
        mine = [s for s in starts.values() if region in s]
        leads = sum(s[region] < d for s in mine for d in s.values())
        follows = sum(s[region] > d for s in mine for d in s.values())
        firsts = sum(len(s) > 1 and s[region] == min(s.values()) for s in mine)
        delay = sum((s[region] - min(s.values())).days for s in mine) / len(mine)
        expected[region] = (len(mine), firsts, leads, follows, leads / (leads + follows) if leads + follows else None, delay)
    got = {r.region: (r.songs, r.firsts, r.leads, r.follows, r.lead_share, r.mean_delay) for r in studies.hit_origins(spark, sf0001).collect()}
    assert got.keys() == expected.keys() and all(got[r] == pytest.approx(expected[r]) for r in got)


def _all_cuts(n, shortest, start=0):
    yield [start]
    for cut in range(start + shortest, n - shortest + 1):
        yield from ([start, *rest] for rest in _all_cuts(n, shortest, cut))


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    values = np.round(np.repeat(rng.random(4), 4) + rng.choice([0, 0.1], 16), 4)
    noise = np.mean(np.diff(values) ** 2)

    def cost(starts):
        parts = np.split(values, starts[1:])
        return round(sum(((p - p.mean()) ** 2).sum() + noise * math.log(16) for p in parts), 9), len(starts), starts

    assert levels.cheapest_cuts(values, 3) == min(map(cost, _all_cuts(16, 3)))[2]
    assert levels.cheapest_cuts(values[:5], 3) == levels.cheapest_cuts(np.ones(20), 3) == [0]


def test_mood_periods_cover_each_city(spark, sf001):
    periods = studies.mood_breaks(spark, sf001).toPandas().sort_values(["city", "first_date"])
    days = combined.combined_from_tables(spark, sf001).where("depression_index IS NOT NULL").groupBy("city").count().collect()
    assert periods.groupby("city").days.sum().to_dict() == {r.city: r["count"] for r in days}
    shifts = periods.groupby("city").mean_index.diff()
    assert np.allclose(periods["shift"].astype(float), shifts, equal_nan=True)


def test_drivers_add_up_to_the_change(spark, sf001):
    scores = {(r.city, r.date): r.depression_index for r in combined.combined_from_tables(spark, sf001).where("depression_index IS NOT NULL").collect()}
    rows = studies.index_change_drivers(spark, sf001).collect()
    before = datetime.timedelta(days=1)
    assert {(r.city, r.date) for r in rows} == {(c, d) for c, d in scores if (c, d - before) in scores}
    for r in rows:
        parts = {p: r[p] for p in ("music", "rain", "clouds", "humidity")}
        assert r.change == pytest.approx(sum(parts.values()), abs=1e-12)
        assert r.change == pytest.approx(scores[r.city, r.date] - scores[r.city, r.date - before], abs=1.1e-4)
        assert r.driver == (max(parts, key=lambda p: abs(parts[p])) if any(parts.values()) else None)


def test_nearest_places_match_all_pairs(spark):
    rng = random.Random(2)
    place = lambda name: (name, rng.randrange(3), rng.choice([0.0, 90.0, rng.uniform(-90, 90), rng.uniform(40, 50)]), rng.choice([180.0, -180.0, rng.uniform(-180, 180), rng.uniform(0, 10)]))
    schema = "city string, date int, lat double, lon double"
    wanted, offered = [place(f"w{i}") for i in range(60)] + [("alone", 9, 0.0, 0.0)], [place(f"o{i}") for i in range(40)]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x[2:]) for x in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    got = {r.city: r.distance_km for r in nearest.nearest_places(spark.createDataFrame(wanted, schema), spark.createDataFrame(offered, schema)).collect()}
    assert got == pytest.approx({w[0]: min(km(w, o) for o in offered if o[1] == w[1]) for w in wanted if w[1] < 9}, abs=1e-6)


def test_every_city_has_a_score_where_its_region_has_a_chart(spark, sf001):
    rows = studies.complete_city_mood(spark, sf001).toPandas()
    assert not rows.duplicated(["city", "date"]).any() and (rows.distance_km[rows.weather_city == rows.city] == 0).all()
    own = combined.combined_from_tables(spark, sf001).where("depression_index IS NOT NULL").toPandas()
    both = rows.merge(own, on=["city", "date"])
    assert (both.weather_city == both.city).all() and (both.depression_index_x == both.depression_index_y).all()
    assert len(both) > 0 and (rows.weather_city != rows.city).any()
