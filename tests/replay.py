"""A plain-Python, day-by-day replay of the daily loads: the brute-force model the Spark plans must equal.

It loops over run dates in order and keeps the stored tables in dicts,
exactly as a row-at-a-time loader would.  Only for small test tables.
"""

import datetime
import re
import uuid

TIME_RE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
REG_RE = re.compile(r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{1,2}), ([0-9]{4})$")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")


def u5(text):
    return str(uuid.uuid5(uuid.NAMESPACE_URL, text))


def parse_time(text):
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = (m.group(7) or ".")[1:]
    micro = int((frac + "000000")[:6]) if frac else 0
    try:
        return datetime.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None


def parse_age(text):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text.strip())
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def parse_registered(text):
    if text is None:
        return None
    m = REG_RE.match(text)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(3)), MONTHS.index(m.group(1)) + 1, int(m.group(2)))
    except ValueError:
        return None


def nulls_last(values):
    return tuple((v is None, v if v is not None else "") for v in values)


def clean(v):
    if v is None:
        return None
    if v in ("NaN", "NaT"):
        return None
    s = v.replace('"', "")
    return None if s == "null" else s


def stamp(run_date):
    return datetime.datetime.strptime(run_date, "%Y%m%d")


def too_long(v, n):
    return v is not None and len(v) > n


def replay(listen_rows, profile_rows, store_rows):
    """Stored users, tracks and listens (dicts by id) after loading every run date in order."""
    users = {r["id"]: dict(r) for r in store_rows}
    tracks, listens = {}, {}
    dates = sorted({r["run_date"] for r in listen_rows} | {r["run_date"] for r in profile_rows})
    by_date_l, by_date_p = {}, {}
    for r in listen_rows:
        by_date_l.setdefault(r["run_date"], []).append(r)
    for r in profile_rows:
        by_date_p.setdefault(r["run_date"], []).append(r)
    published = {}
    for d in dates:
        lrows, prows = by_date_l.get(d, []), by_date_p.get(d, [])
        # builds
        named = [r for r in prows if r["user_name"] != "#id" and r["user_name"] is not None]
        first = {}
        for r in named:
            k = nulls_last([r["gender"], r["age"], r["country"], r["registered"]])
            if r["user_name"] not in first or k < first[r["user_name"]][0]:
                first[r["user_name"]] = (k, r)
        b_users = [
            {"id": u5(n), "user_name": n, "gender": r["gender"], "age": parse_age(r["age"]), "country": r["country"],
             "registered": parse_registered(r["registered"])}
            for n, (_, r) in first.items()
        ]
        tfirst = {}
        for r in lrows:
            if r["track_id"] is None:
                continue
            k = nulls_last([r["track_name"], r["artist_name"], r["artist_id"]])
            if r["track_id"] not in tfirst or k < tfirst[r["track_id"]][0]:
                tfirst[r["track_id"]] = (k, r)
        b_tracks = [{"id": t, "track_name": r["track_name"], "track_id": t, "artist_name": r["artist_name"],
                     "artist_id": r["artist_id"]} for t, (_, r) in tfirst.items()]
        b_listens = {}
        for r in lrows:
            if r["user_name"] is None or r["track_id"] is None or r["listened_at"] is None:
                continue
            ts = parse_time(r["listened_at"])
            if ts is None:
                continue
            i = u5(f"{r['user_name']} {r['track_id']} {r['listened_at']}")
            b_listens[i] = {"id": i, "user_id": u5(r["user_name"]), "track_id": r["track_id"], "listened_at": ts,
                            "date": ts.date()}
        # gate
        distinct_ids = {r["track_id"] for r in lrows if r["track_id"] is not None}
        failed = (
            (len(prows) > 0 and not b_users)
            or any(t["track_name"] in (None, "") or t["artist_name"] in (None, "") for t in b_tracks)
            or len(b_tracks) != len(distinct_ids)
            or (len(lrows) > 0 and not b_tracks)
            or (len(lrows) > 0 and not b_listens)
        )
        published[d] = not failed
        if failed:
            continue
        ts_d = stamp(d)
        for u in b_users:
            if too_long(u["user_name"], 255) or too_long(u["gender"], 1) or too_long(u["country"], 100):
                continue
            old = users.get(u["id"])
            users[u["id"]] = {**u, "date_created": old["date_created"] if old else ts_d, "last_updated": ts_d}
        for t in b_tracks:
            c = {**t, "track_name": clean(t["track_name"]), "artist_name": clean(t["artist_name"]),
                 "artist_id": clean(t["artist_id"])}
            if c["track_name"] is None:
                continue
            old = tracks.get(c["id"])
            tracks[c["id"]] = {**c, "date_created": old["date_created"] if old else ts_d, "last_updated": ts_d}
        for i, lst in b_listens.items():
            if lst["user_id"] not in users or lst["track_id"] not in tracks:
                continue
            old = listens.get(i)
            if old:
                old["last_updated"] = ts_d
            else:
                listens[i] = {**lst, "date_created": ts_d, "last_updated": ts_d}
    return users, tracks, listens, published
