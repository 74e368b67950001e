"""A plain single-machine version of the catalogue rules, used to check the Spark jobs.

It reads the Parquet tables with pyarrow and applies each rule record by
record with Python's ``json`` and ``re``, the most direct reading of the
rules, so that the distributed expressions can be compared with it.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

ALT_TITLE_KEYS = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
                  "Hepburn", "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "Original title",
                  "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional",
                  "Yiddish"]
# Renames applied one after the other; a later rename overwrites its target.
RENAMES = [("Adaptation by", "Writer(s)"), ("Country of origin", "Country"), ("Directed by", "Director"),
           ("Distributed by", "Distributor"), ("Edited by", "Editor(s)"), ("Length", "Running time"),
           ("Original release", "Release date"), ("Music by", "Composer(s)"), ("Produced by", "Producer(s)"),
           ("Producer", "Producer(s)"), ("Productioncompanies ", "Production company(s)"),
           ("Productioncompany ", "Production company(s)"), ("Released", "Release Date"),
           ("Release Date", "Release date"), ("Screen story by", "Writer(s)"), ("Screenplay by", "Writer(s)"),
           ("Story by", "Writer(s)"), ("Theme music composer", "Composer(s)"), ("Written by", "Writer(s)")]

FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
FORM_TWO = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DATE_FORMS = [MONTHS + r"\s[123]\d,\s\d{4}", r"\d{4}.[01]\d.[123]\d", MONTHS + r"\s\d{4}", r"\d{4}"]


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def records(tables_dir: str) -> list[tuple[int, dict]]:
    return sorted((r["rec_pos"], json.loads(r["record"])) for r in table(tables_dir, "film_infobox"))


def is_film(m: dict) -> bool:
    return ("Director" in m or "Directed by" in m) and "imdb_link" in m and "No. of episodes" not in m


def holders(field: str) -> list[str]:
    """Keys that may hold a field, the weightiest last; a synonym has its own synonyms."""
    return [field] + [key for old, new in RENAMES if new == field for key in holders(old)]


def clean_movie(m: dict) -> dict:
    moved = {*ALT_TITLE_KEYS, *(old for old, _ in RENAMES)}
    fields = {key: value for key, value in m.items() if key not in moved}
    for field in {new for _, new in RENAMES} - moved:
        present = [key for key in holders(field) if key in m]
        if present:
            fields[field] = m[present[-1]]
    titles = {key: m[key] for key in ALT_TITLE_KEYS if key in m}
    return fields | ({"alt_titles": titles} if titles else {})


def imdb_id(m: dict):
    link = m.get("imdb_link")
    if not isinstance(link, str):
        return None
    hit = re.search(r"tt\d{7}", link)
    return hit.group(0) if hit else None


def deduped_films(tables_dir: str) -> list[tuple[int, dict, str | None]]:
    seen, out = set(), []
    for pos, m in records(tables_dir):
        if not is_film(m):
            continue
        key = imdb_id(m)
        if key in seen:
            continue
        seen.add(key)
        out.append((pos, clean_movie(m), key))
    return out


def text(v):
    if v is None:
        return None
    if isinstance(v, list):
        return " ".join(x if isinstance(x, str) else json.dumps(x) for x in v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def money(s):
    figure = re.search(f"{FORM_ONE}|{FORM_TWO}", re.sub(r"\$.*[-—–](?![a-z])", "$", s or ""), re.I)
    if figure is None:
        return None
    number, unit = re.fullmatch(r"\$\s*([\d.,]+)\s*(\w?).*", figure[0]).groups()
    try:
        return float(number.replace(",", "")) * {"": 1, "m": 1e6, "b": 1e9}[unit.lower()]
    except ValueError:
        return None


def budget(s):
    if s is None:
        return None
    s = re.sub(r"\$.*[-—–](?![a-z])", "$", s)
    s = re.sub(r"\[\d+\]\s*", "", s)
    return money(s)


def release_date(s):
    if s is None:
        return None
    hit = re.search("(" + "|".join(DATE_FORMS) + ")", s)
    if not hit:
        return None
    t = hit.group(0)
    months = MONTHS[3:-1].split("|")
    try:
        if re.fullmatch(DATE_FORMS[0], t):
            mon, rest = re.split(r"\s", t, maxsplit=1)
            day, year = re.findall(r"\d+", rest)
            return dt.date(int(year), months.index(mon) + 1, int(day))
        if re.fullmatch(DATE_FORMS[1], t):
            return dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
        if re.fullmatch(DATE_FORMS[2], t):
            mon, year = re.split(r"\s", t)
            return dt.date(int(year), months.index(mon) + 1, 1)
        return dt.date(int(t), 1, 1)
    except ValueError:
        return None


def running_time(s):
    if s is None:
        return None
    hit = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", s)
    g = [float(x) if x else 0.0 for x in (hit.groups() if hit else (None, None, None))]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


def as_list(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [x if isinstance(x, str) or x is None else json.dumps(x) for x in v]
    return [v if isinstance(v, str) else json.dumps(v)]


def num(s):
    if s is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s.strip()):
        return None
    return float(s)


def clean_metadata(tables_dir: str) -> list[dict]:
    out = []
    for r in table(tables_dir, "film_metadata"):
        if r["adult"] != "False":
            continue
        if r["budget"] is None or not re.fullmatch(r"-?\d+", r["budget"]):
            raise ValueError("bad budget")
        r = dict(r)
        del r["adult"]
        r["budget"] = int(r["budget"])
        r["id"] = None if num(r["id"]) is None else int(num(r["id"]))
        for c in ("popularity", "revenue", "runtime", "vote_average"):
            r[c] = num(r[c])
        r["vote_count"] = None if num(r["vote_count"]) is None else int(num(r["vote_count"]))
        r["release_date"] = None if r["release_date"] is None else dt.date.fromisoformat(r["release_date"])
        r["video"] = r["video"] == "True"
        out.append(r)
    return out


def clean_films(tables_dir: str) -> list[dict]:
    out = []
    for pos, m, key in deduped_films(tables_dir):
        s = lambda k: m.get(k) if isinstance(m.get(k), str) else None
        out.append({
            "rec_pos": pos, "imdb_id": key, "url": s("url"), "title": s("title"), "imdb_link": s("imdb_link"),
            "box_office": money(text(m.get("Box office"))), "budget": budget(text(m.get("Budget"))),
            "release_date": release_date(text(m.get("Release date"))),
            "running_time": running_time(text(m.get("Running time"))),
            **{c: as_list(m.get(k)) for c, k in [
                ("director", "Director"), ("writers", "Writer(s)"), ("producers", "Producer(s)"),
                ("composers", "Composer(s)"), ("editors", "Editor(s)"), ("distributor", "Distributor"),
                ("country", "Country"), ("language", "Language"), ("starring", "Starring"),
                ("cinematography", "Cinematography"), ("based_on", "Based on"),
                ("production_companies", "Production company(s)")]},
        })
    return out


def reconcile(tables_dir: str) -> list[dict]:
    films, meta = clean_films(tables_dir), clean_metadata(tables_dir)
    out = []

    def fill(k, w):
        return w if k == 0 else k

    for f in films:
        for m in meta:
            if m["imdb_id"] != f["imdb_id"]:
                continue
            out.append({
                "imdb_id": f["imdb_id"], "kaggle_id": m["id"], "title": m["title"],
                "original_title": m["original_title"], "tagline": m["tagline"],
                "belongs_to_collection": m["belongs_to_collection"], "wikipedia_url": f["url"],
                "imdb_link": f["imdb_link"], "runtime": fill(m["runtime"], f["running_time"]),
                "budget": fill(float(m["budget"]), f["budget"]), "revenue": fill(m["revenue"], f["box_office"]),
                "release_date": m["release_date"], "popularity": m["popularity"],
                "vote_average": m["vote_average"], "vote_count": m["vote_count"], "genres": m["genres"],
                "original_language": m["original_language"], "overview": m["overview"],
                "spoken_languages": m["spoken_languages"], "country": f["country"],
                "production_companies": m["production_companies"],
                "production_countries": m["production_countries"], "distributor": f["distributor"],
                "producers": f["producers"], "director": f["director"], "starring": f["starring"],
                "cinematography": f["cinematography"], "editors": f["editors"], "writers": f["writers"],
                "composers": f["composers"], "based_on": f["based_on"],
                "_release_date_wiki": f["release_date"],
            })
    return out


def rating_counts(tables_dir: str) -> dict[int, dict[float, int]]:
    counts: dict[int, dict[float, int]] = {}
    for r in table(tables_dir, "film_ratings"):
        if r["movieId"] is None or r["rating"] is None or r["userId"] is None:
            continue
        per = counts.setdefault(r["movieId"], {})
        per[r["rating"]] = per.get(r["rating"], 0) + 1
    return counts


def canon(rows, cols=None):
    """Rows as a sorted list of tuples, floats rounded, for multiset comparison."""
    def c(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, list):
            return tuple(c(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, c(x)) for k, x in v.items()))
        return v
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        keys = cols or list(d.keys())
        out.append(tuple(c(d[k]) for k in keys))
    return sorted(out, key=repr)
