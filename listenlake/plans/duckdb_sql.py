"""Expected-result SQL for DuckDB: what each query returns, stated independently.

Each constant is one self-contained statement over views named after the
input tables (``listen_feed``, ``profile_feed``, ``user_store``,
``legacy_tracks``).  The tests run them next to the Spark jobs and compare
the results row for row.  The SQL is written for clarity, with window
functions and correlated subqueries where they read best, not for speed.
"""

# The RFC 4122 URL namespace UUID, as hex.
_URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def _uuid5(text: str) -> str:
    h = f"sha1(unhex('{_URL_NAMESPACE_HEX}') || encode({text}))"
    return (
        f"(substr({h},1,8) || '-' || substr({h},9,4) || '-5' || substr({h},14,3) || '-' || "
        f"translate(substr({h},17,1),'0123456789abcdef','89ab89ab89ab89ab') || substr({h},18,3) || '-' || "
        f"substr({h},21,12))"
    )


_TIME_RE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?"


def _ts(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_TIME_RE}') THEN try_cast("
        f"regexp_extract({text}, '{_TIME_RE}', 1) || ' ' || regexp_extract({text}, '{_TIME_RE}', 2) AS TIMESTAMP) END)"
    )


def _age(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS INTEGER) END)"


_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def _registered(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '({_MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}') "
        f"THEN CAST(try_strptime({text}, '%b %d, %Y') AS DATE) END)"
    )


def _clean(text: str) -> str:
    return (
        f"(CASE WHEN {text} IN ('NaN', 'NaT') OR replace({text}, '\"', '') = 'null' THEN NULL "
        f"ELSE replace({text}, '\"', '') END)"
    )


def _run_ts(text: str) -> str:
    return f"CAST(strptime({text}, '%Y%m%d') AS TIMESTAMP)"


# Daily builds of every run date, the per-date gate, and the stored tables
# after all loads.  Used as a CTE prelude.
_BUILDS = f"""
pu AS (
  SELECT run_date, user_name, gender, age, country, registered,
         row_number() OVER (PARTITION BY run_date, user_name ORDER BY gender ASC NULLS LAST, age ASC NULLS LAST,
                            country ASC NULLS LAST, registered ASC NULLS LAST) AS rn
  FROM pf WHERE user_name IS DISTINCT FROM '#id' AND user_name IS NOT NULL),
bu AS (
  SELECT run_date, {_uuid5('user_name')} AS id, user_name, gender, {_age('age')} AS age, country,
         {_registered('registered')} AS registered
  FROM pu WHERE rn = 1),
pt AS (
  SELECT run_date, track_id, track_name, artist_name, artist_id,
         row_number() OVER (PARTITION BY run_date, track_id ORDER BY track_name ASC NULLS LAST,
                            artist_name ASC NULLS LAST, artist_id ASC NULLS LAST) AS rn
  FROM lf WHERE track_id IS NOT NULL),
bt AS (SELECT run_date, track_id AS id, track_name, track_id, artist_name, artist_id FROM pt WHERE rn = 1),
lr AS (
  SELECT run_date, user_name, track_id, listened_at, {_ts('listened_at')} AS ts
  FROM lf WHERE user_name IS NOT NULL AND track_id IS NOT NULL AND listened_at IS NOT NULL),
bl0 AS (SELECT DISTINCT run_date, user_name, track_id, listened_at, ts FROM lr WHERE ts IS NOT NULL),
bl AS (
  SELECT run_date, {_uuid5("user_name || ' ' || track_id || ' ' || listened_at")} AS id,
         {_uuid5('user_name')} AS user_id, track_id, ts AS listened_at, CAST(ts AS DATE) AS date
  FROM bl0)
"""

_CHECKS = """
days AS (SELECT run_date FROM lf UNION SELECT run_date FROM pf),
chk AS (
  SELECT d.run_date,
    (SELECT count(*) FROM pf p WHERE p.run_date = d.run_date) AS profile_rows,
    (SELECT count(*) FROM lf l WHERE l.run_date = d.run_date) AS listen_rows,
    (SELECT count(*) FROM pf p WHERE p.run_date = d.run_date AND p.user_name IS NULL) AS u_null,
    (SELECT count(*) FROM pf p WHERE p.run_date = d.run_date AND p.user_name = '') AS u_empty,
    (SELECT count(p.user_name) - count(DISTINCT p.user_name) FROM pf p
      WHERE p.run_date = d.run_date AND p.user_name IS DISTINCT FROM '#id') AS u_dup,
    (SELECT count(*) FROM bu WHERE bu.run_date = d.run_date) AS u_rows,
    (SELECT count(*) FROM bt WHERE bt.run_date = d.run_date AND track_name IS NULL) AS t_null_name,
    (SELECT count(*) FROM bt WHERE bt.run_date = d.run_date AND track_name = '') AS t_empty_name,
    (SELECT count(*) FROM bt WHERE bt.run_date = d.run_date AND artist_name IS NULL) AS t_null_artist,
    (SELECT count(*) FROM bt WHERE bt.run_date = d.run_date AND artist_name = '') AS t_empty_artist,
    (SELECT count(*) FROM bt WHERE bt.run_date = d.run_date AND track_id IS NULL) AS t_null_id,
    (SELECT count(*) FROM bt WHERE bt.run_date = d.run_date)
      - (SELECT count(DISTINCT track_id) FROM lf l WHERE l.run_date = d.run_date) AS t_mismatch,
    (SELECT count(*) FROM bt WHERE bt.run_date = d.run_date) AS t_rows,
    (SELECT count(*) FROM bl WHERE bl.run_date = d.run_date AND track_id IS NULL) AS l_null_track,
    (SELECT count(*) FROM bl WHERE bl.run_date = d.run_date AND track_id = '') AS l_empty_track,
    (SELECT count(*) FROM bl WHERE bl.run_date = d.run_date AND user_id IS NULL) AS l_null_user,
    (SELECT count(*) FROM bl WHERE bl.run_date = d.run_date AND user_id = '') AS l_empty_user,
    (SELECT count(*) FROM bl WHERE bl.run_date = d.run_date AND listened_at IS NULL) AS l_null_time,
    (SELECT count(*) FROM bl WHERE bl.run_date = d.run_date AND id IS NULL) AS l_null_id,
    (SELECT count(*) - count(DISTINCT id) FROM bl WHERE bl.run_date = d.run_date) AS l_dup,
    (SELECT count(*) FROM bl WHERE bl.run_date = d.run_date) AS l_rows
  FROM days d),
gate AS (
  SELECT run_date,
    (profile_rows > 0 AND u_rows = 0) OR t_null_name > 0 OR t_empty_name > 0 OR t_null_artist > 0
    OR t_empty_artist > 0 OR t_null_id > 0 OR t_mismatch <> 0 OR (listen_rows > 0 AND t_rows = 0)
    OR l_null_track > 0 OR l_empty_track > 0 OR l_null_user > 0 OR l_empty_user > 0 OR l_null_time > 0
    OR l_null_id > 0 OR l_dup > 0 OR (listen_rows > 0 AND l_rows = 0) AS failed
  FROM chk),
ok_days AS (SELECT run_date FROM gate WHERE NOT failed)
"""

_STORED = f"""
ul AS (
  SELECT * FROM bu WHERE run_date IN (SELECT run_date FROM ok_days)
    AND length(user_name) <= 255 AND coalesce(length(gender), 0) <= 1 AND coalesce(length(country), 0) <= 100),
ul_last AS (
  SELECT *, min(run_date) OVER (PARTITION BY id) AS first_run,
         row_number() OVER (PARTITION BY id ORDER BY run_date DESC) AS rn FROM ul),
users AS (
  SELECT coalesce(n.id, s.id) AS id,
         CASE WHEN n.id IS NOT NULL THEN n.user_name ELSE s.user_name END AS user_name,
         CASE WHEN n.id IS NOT NULL THEN n.gender ELSE s.gender END AS gender,
         CASE WHEN n.id IS NOT NULL THEN n.age ELSE s.age END AS age,
         CASE WHEN n.id IS NOT NULL THEN n.country ELSE s.country END AS country,
         CASE WHEN n.id IS NOT NULL THEN n.registered ELSE s.registered END AS registered,
         CASE WHEN s.id IS NOT NULL THEN s.date_created ELSE {_run_ts('n.first_run')} END AS date_created,
         CASE WHEN n.id IS NOT NULL THEN {_run_ts('n.run_date')} ELSE s.last_updated END AS last_updated
  FROM user_store s FULL JOIN (SELECT * FROM ul_last WHERE rn = 1) n ON s.id = n.id),
user_from AS (
  SELECT id, min(f) AS f FROM (SELECT id, '00000000' AS f FROM user_store UNION ALL SELECT id, run_date FROM ul)
  GROUP BY id),
tl AS (
  SELECT * FROM (
    SELECT run_date, id, {_clean('track_name')} AS track_name, track_id, {_clean('artist_name')} AS artist_name,
           {_clean('artist_id')} AS artist_id
    FROM bt WHERE run_date IN (SELECT run_date FROM ok_days))
  WHERE track_name IS NOT NULL),
tl_last AS (
  SELECT *, min(run_date) OVER (PARTITION BY id) AS first_run,
         row_number() OVER (PARTITION BY id ORDER BY run_date DESC) AS rn FROM tl),
tracks AS (
  SELECT id, track_name, track_id, artist_name, artist_id, {_run_ts('first_run')} AS date_created,
         {_run_ts('run_date')} AS last_updated
  FROM tl_last WHERE rn = 1),
track_from AS (SELECT id, min(run_date) AS f FROM tl GROUP BY id),
ll AS (
  SELECT bl.* FROM bl
  JOIN user_from uf ON uf.id = bl.user_id AND uf.f <= bl.run_date
  JOIN track_from tf ON tf.id = bl.track_id AND tf.f <= bl.run_date
  WHERE bl.run_date IN (SELECT run_date FROM ok_days)),
listens AS (
  SELECT id, any_value(user_id) AS user_id, any_value(track_id) AS track_id, any_value(listened_at) AS listened_at,
         any_value(date) AS date, {_run_ts('min(run_date)')} AS date_created, {_run_ts('max(run_date)')} AS last_updated
  FROM ll GROUP BY id)
"""



def _feeds(cond: str = "TRUE") -> str:
    return (
        f"WITH lf AS (SELECT * FROM listen_feed WHERE {cond}), "
        f"pf AS (SELECT * FROM profile_feed WHERE {cond}),"
    )


def _state(cond: str = "TRUE") -> str:
    return _feeds(cond) + _BUILDS + "," + _CHECKS + "," + _STORED


_STATE = _state()

_VALID = f"""
WITH vl AS (
  SELECT DISTINCT user_name, track_id, listened_at AS listened_at_text, {_ts('listened_at')} AS listened_at
  FROM listen_feed
  WHERE user_name IS NOT NULL AND track_id IS NOT NULL AND {_ts('listened_at')} IS NOT NULL),
v AS (SELECT *, CAST(listened_at AS DATE) AS date FROM vl)
"""

_LAST_PROFILE_DATE = "(SELECT max(run_date) FROM profile_feed)"
_LAST_LISTEN_DATE = "(SELECT max(run_date) FROM listen_feed)"

BUILD_USERS = (
    _feeds() + _BUILDS
    + f"SELECT id, user_name, gender, age, country, registered FROM bu WHERE run_date = {_LAST_PROFILE_DATE}"
)
BUILD_TRACKS = (
    _feeds() + _BUILDS
    + f"SELECT id, track_name, track_id, artist_name, artist_id FROM bt WHERE run_date = {_LAST_LISTEN_DATE}"
)
BUILD_LISTENS = (
    _feeds() + _BUILDS
    + f"SELECT id, user_id, track_id, listened_at, date FROM bl WHERE run_date = {_LAST_LISTEN_DATE}"
)

ENTITY_QUALITY_REPORT = _feeds() + _BUILDS + "," + _CHECKS + """,
last AS (SELECT * FROM chk WHERE run_date = (SELECT max(run_date) FROM days)),
r AS (
  SELECT 'users' AS table_name, 'null_user_name' AS check_name, 'warn' AS severity, u_null AS failures FROM last
  UNION ALL SELECT 'users', 'empty_user_name', 'warn', u_empty FROM last
  UNION ALL SELECT 'users', 'duplicate_user_name', 'warn', u_dup FROM last
  UNION ALL SELECT 'users', 'no_rows', 'error', CASE WHEN profile_rows > 0 AND u_rows = 0 THEN 1 ELSE 0 END FROM last
  UNION ALL SELECT 'tracks', 'null_track_name', 'error', t_null_name FROM last
  UNION ALL SELECT 'tracks', 'empty_track_name', 'error', t_empty_name FROM last
  UNION ALL SELECT 'tracks', 'null_artist_name', 'error', t_null_artist FROM last
  UNION ALL SELECT 'tracks', 'empty_artist_name', 'error', t_empty_artist FROM last
  UNION ALL SELECT 'tracks', 'null_track_id', 'error', t_null_id FROM last
  UNION ALL SELECT 'tracks', 'count_mismatch', 'error', t_mismatch FROM last
  UNION ALL SELECT 'tracks', 'no_rows', 'error', CASE WHEN listen_rows > 0 AND t_rows = 0 THEN 1 ELSE 0 END FROM last
  UNION ALL SELECT 'listens', 'null_track_id', 'error', l_null_track FROM last
  UNION ALL SELECT 'listens', 'empty_track_id', 'error', l_empty_track FROM last
  UNION ALL SELECT 'listens', 'null_user_id', 'error', l_null_user FROM last
  UNION ALL SELECT 'listens', 'empty_user_id', 'error', l_empty_user FROM last
  UNION ALL SELECT 'listens', 'null_listened_at', 'error', l_null_time FROM last
  UNION ALL SELECT 'listens', 'null_id', 'error', l_null_id FROM last
  UNION ALL SELECT 'listens', 'duplicate_id', 'error', l_dup FROM last
  UNION ALL SELECT 'listens', 'no_rows', 'error', CASE WHEN listen_rows > 0 AND l_rows = 0 THEN 1 ELSE 0 END FROM last)
SELECT table_name, check_name, severity, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

LOAD_USERS = _STATE + "SELECT * FROM users"
LOAD_TRACKS = _STATE + "SELECT * FROM tracks"
LOAD_LISTENS = _STATE + "SELECT * FROM listens"

_AUD = """,
ud AS (SELECT DISTINCT user_id, date FROM listens),
obs AS (SELECT DISTINCT date FROM listens),
aud AS (
  SELECT o.date, (SELECT count(DISTINCT user_id) FROM ud WHERE ud.date BETWEEN o.date - INTERVAL 6 DAY AND o.date)
         AS number_active_users
  FROM obs o)
"""

# Half-up rounding to hundredths in integers: floor((n * 20000 + t) / (2 t)) / 100.
_PCT = "CAST(((number_active_users * 20000 + t) // (2 * t)) AS DECIMAL(18,0)) / 100"

ACTIVE_USERS_DAILY = _STATE + _AUD + f"""
SELECT date, number_active_users,
       CAST({_PCT} AS DECIMAL(5,2)) AS percentage_active_users
FROM aud, (SELECT count(*) AS t FROM users)
"""

_FIRST_SONG = """,
fs AS (
  SELECT user_id, (SELECT any_value(user_name) FROM users WHERE users.id = earliest.user_id) AS user_name,
         track_id, (SELECT any_value(track_name) FROM tracks WHERE tracks.id = earliest.track_id) AS track_name,
         (SELECT any_value(artist_name) FROM tracks WHERE tracks.id = earliest.track_id) AS artist_name, listened_at
  FROM (SELECT * FROM listens QUALIFY rank() OVER (PARTITION BY user_id ORDER BY listened_at) = 1) earliest)
"""
FIRST_SONG_EACH_USER_LISTEN = _STATE + _FIRST_SONG + "SELECT * FROM fs ORDER BY listened_at"

_TOP3 = """,
cnt AS (SELECT user_id, date, count(*) AS number_of_listens FROM listens GROUP BY user_id, date),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY number_of_listens DESC, date DESC) AS rn FROM cnt),
top3 AS (
  SELECT r.user_id, u.user_name, r.date, r.number_of_listens
  FROM ranked r JOIN users u ON u.id = r.user_id WHERE rn <= 3)
"""
TOP3_LISTENING_DAYS = _STATE + _TOP3 + "SELECT * FROM top3"

HOT_KEY_REPORT = _STATE + """,
keys AS (SELECT 'user_id' AS key_column, user_id AS key_value FROM listens
         UNION ALL SELECT 'track_id', track_id FROM listens)
SELECT key_column, key_value, count(*) AS listens, count(*) / (SELECT count(*) FROM listens) AS share
FROM keys GROUP BY key_column, key_value
"""

USER_DAILY_LISTEN_COUNTS = _STATE + """
SELECT user_id, date, count(*) AS number_of_listens FROM listens GROUP BY user_id, date
"""

_MARTS = _STATE + _AUD + _FIRST_SONG + _TOP3 + f""",
au AS (SELECT date, number_active_users, CAST({_PCT} AS DECIMAL(5,2)) AS percentage_active_users
       FROM aud, (SELECT count(*) AS t FROM users))
"""

_TESTS = """
SELECT 'top3_listening_days' AS mart, 'user_id' AS column_name, 'not_null' AS test,
       (SELECT count(*) FROM top3 WHERE user_id IS NULL) AS failures
UNION ALL SELECT 'top3_listening_days', 'user_name', 'not_null', (SELECT count(*) FROM top3 WHERE user_name IS NULL)
UNION ALL SELECT 'top3_listening_days', 'date', 'not_null', (SELECT count(*) FROM top3 WHERE date IS NULL)
UNION ALL SELECT 'top3_listening_days', 'number_of_listens', 'not_null',
  (SELECT count(*) FROM top3 WHERE number_of_listens IS NULL)
UNION ALL SELECT 'top3_listening_days', 'user_id', 'relationships',
  (SELECT count(*) FROM top3 WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
UNION ALL SELECT 'first_song_each_user_listen', 'user_name', 'not_null', (SELECT count(*) FROM fs WHERE user_name IS NULL)
UNION ALL SELECT 'first_song_each_user_listen', 'track_name', 'not_null', (SELECT count(*) FROM fs WHERE track_name IS NULL)
UNION ALL SELECT 'first_song_each_user_listen', 'artist_name', 'not_null',
  (SELECT count(*) FROM fs WHERE artist_name IS NULL)
UNION ALL SELECT 'first_song_each_user_listen', 'listened_at', 'not_null',
  (SELECT count(*) FROM fs WHERE listened_at IS NULL)
UNION ALL SELECT 'first_song_each_user_listen', 'user_name', 'relationships',
  (SELECT count(*) FROM fs WHERE user_name IS NOT NULL
     AND user_name NOT IN (SELECT user_name FROM users WHERE user_name IS NOT NULL))
UNION ALL SELECT 'first_song_each_user_listen', 'track_name', 'relationships',
  (SELECT count(*) FROM fs WHERE track_name IS NOT NULL
     AND track_name NOT IN (SELECT track_name FROM tracks WHERE track_name IS NOT NULL))
UNION ALL SELECT 'active_users_daily', 'date', 'not_null', (SELECT count(*) FROM au WHERE date IS NULL)
UNION ALL SELECT 'active_users_daily', 'number_active_users', 'not_null',
  (SELECT count(*) FROM au WHERE number_active_users IS NULL)
UNION ALL SELECT 'active_users_daily', 'percentage_active_users', 'not_null',
  (SELECT count(*) FROM au WHERE percentage_active_users IS NULL)
UNION ALL SELECT 'active_users_daily', 'date', 'unique',
  (SELECT count(*) FROM (SELECT date FROM au WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1))
"""

MART_DATA_TESTS = _MARTS + _TESTS

REBUILD_MARTS = _MARTS + ", tests AS (" + _TESTS + """)
SELECT c.mart, c.row_count, CAST(sum(t.failures) AS BIGINT) AS test_failures
FROM (SELECT 'active_users_daily' AS mart, (SELECT count(*) FROM au) AS row_count
      UNION ALL SELECT 'first_song_each_user_listen', (SELECT count(*) FROM fs)
      UNION ALL SELECT 'top3_listening_days', (SELECT count(*) FROM top3)) c
JOIN tests t ON t.mart = c.mart GROUP BY c.mart, c.row_count
"""

DAILY_REFRESH = _MARTS + """
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count
UNION ALL SELECT 'tracks', (SELECT count(*) FROM tracks)
UNION ALL SELECT 'listens', (SELECT count(*) FROM listens)
UNION ALL SELECT 'active_users_daily', (SELECT count(*) FROM au)
UNION ALL SELECT 'first_song_each_user_listen', (SELECT count(*) FROM fs)
UNION ALL SELECT 'top3_listening_days', (SELECT count(*) FROM top3)
"""

BACKFILL_RUN_DATES = _STATE + """,
fl AS (SELECT id, min(run_date) AS f FROM ll GROUP BY id)
SELECT g.run_date, NOT g.failed AS published, (SELECT count(*) FROM fl WHERE f <= g.run_date) AS listens_after
FROM gate g
"""

# ---- activity over valid listens ---------------------------------------------

LISTENS_PER_DAY = _VALID + """
SELECT date, count(*) AS listens, count(DISTINCT user_name) AS listeners FROM v GROUP BY date
"""

ACTIVE_USERS_30_DAY = _VALID + """,
ud AS (SELECT DISTINCT user_name, date FROM v),
obs AS (SELECT DISTINCT date FROM v)
SELECT o.date, (SELECT count(DISTINCT user_name) FROM ud WHERE ud.date BETWEEN o.date - INTERVAL 29 DAY AND o.date)
       AS active_users
FROM obs o
"""

NEW_LISTENERS_PER_DAY = _VALID + """,
f AS (SELECT user_name, CAST(min(listened_at) AS DATE) AS date FROM v GROUP BY user_name),
n AS (SELECT date, count(*) AS new_listeners FROM f GROUP BY date)
SELECT date, new_listeners, sum(new_listeners) OVER (ORDER BY date) AS cumulative_listeners FROM n
"""

USER_LISTENING_SUMMARY = _VALID + """
SELECT user_name, count(*) AS listens, count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT date) AS active_days,
       min(listened_at) AS first_listen, max(listened_at) AS last_listen
FROM v GROUP BY user_name
"""

_KEPT = """,
kept AS (
  SELECT track_id, track_name, artist_name, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY track_name ASC NULLS LAST, artist_name ASC NULLS LAST,
                                 artist_id ASC NULLS LAST) AS rn
    FROM listen_feed WHERE track_id IS NOT NULL)
  WHERE rn = 1)
"""

TRACK_POPULARITY = _VALID + _KEPT + """,
c AS (SELECT track_id, count(*) AS listens, count(DISTINCT user_name) AS listeners FROM v GROUP BY track_id)
SELECT c.track_id, k.track_name, k.artist_name, c.listens, c.listeners FROM c LEFT JOIN kept k USING (track_id)
"""

ARTIST_POPULARITY = _VALID + _KEPT + """
SELECT k.artist_id, count(*) AS listens, count(DISTINCT v.user_name) AS listeners, count(DISTINCT v.track_id) AS tracks
FROM v JOIN kept k USING (track_id) WHERE k.artist_id IS NOT NULL GROUP BY k.artist_id
"""

TOP3_TRACKS_PER_USER = _VALID + """,
c AS (SELECT user_name, track_id, count(*) AS listens FROM v GROUP BY user_name, track_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY listens DESC, track_id ASC) AS rk FROM c)
SELECT user_name, track_id, listens, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""

TOP_TRACKS_PER_MONTH = _VALID + """,
c AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, track_id, count(*) AS listens FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY listens DESC, track_id ASC) AS rk FROM c)
SELECT month, track_id, listens, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 10
"""

FIRST_LISTEN_EACH_TRACK = _VALID + """,
p AS (SELECT DISTINCT track_id, user_name, listened_at FROM v)
SELECT p.track_id, p.user_name, p.listened_at FROM p
JOIN (SELECT track_id, min(listened_at) AS m FROM v GROUP BY track_id) f ON f.track_id = p.track_id AND p.listened_at = f.m
"""

WEEKLY_RETENTION = _VALID + """,
w AS (SELECT DISTINCT user_name, CAST(date_trunc('week', listened_at) AS DATE) AS week FROM v)
SELECT a.week, count(*) AS listeners, count(b.user_name) AS retained
FROM w a LEFT JOIN w b ON b.user_name = a.user_name AND b.week = a.week + INTERVAL 7 DAY
GROUP BY a.week
"""

# ---- feed reports --------------------------------------------------------------

LATE_ARRIVAL_REPORT = f"""
WITH r AS (SELECT run_date, CAST({_ts('listened_at')} AS DATE) AS d FROM listen_feed),
x AS (SELECT run_date, date_diff('day', d, CAST(strptime(run_date, '%Y%m%d') AS DATE)) AS lag FROM r WHERE d IS NOT NULL)
SELECT run_date, count(*) AS row_count, count(*) FILTER (WHERE lag >= 2) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag < 0) AS early_rows
FROM x GROUP BY run_date
"""

DUPLICATE_LISTEN_REPORT = f"""
WITH r AS (
  SELECT *, coalesce(user_name IS NOT NULL AND track_id IS NOT NULL AND {_ts('listened_at')} IS NOT NULL, FALSE) AS kept
  FROM listen_feed),
raw AS (SELECT run_date, count(*) AS raw_rows, count(*) FILTER (WHERE kept) AS kept_rows FROM r GROUP BY run_date),
d AS (SELECT DISTINCT run_date, user_name, track_id, listened_at FROM r WHERE kept),
f AS (SELECT user_name, track_id, listened_at, min(run_date) AS fr FROM d GROUP BY 1, 2, 3),
l AS (
  SELECT d.run_date, count(*) AS listens, count(*) FILTER (WHERE f.fr < d.run_date) AS seen_before
  FROM d JOIN f USING (user_name, track_id, listened_at) GROUP BY d.run_date)
SELECT raw.run_date, raw_rows, kept_rows, coalesce(listens, 0) AS listens,
       kept_rows - coalesce(listens, 0) AS repeated_in_batch, coalesce(seen_before, 0) AS seen_before
FROM raw LEFT JOIN l USING (run_date)
"""

TRACK_SPELLING_CONFLICTS = """
WITH s AS (
  SELECT track_id, track_name, artist_name, artist_id, count(*) AS n FROM listen_feed WHERE track_id IS NOT NULL
  GROUP BY ALL),
k AS (
  SELECT track_id, track_name, artist_name,
         row_number() OVER (PARTITION BY track_id ORDER BY track_name ASC NULLS LAST, artist_name ASC NULLS LAST,
                            artist_id ASC NULLS LAST) AS rn
  FROM s)
SELECT s.track_id, count(*) AS spellings, sum(n) AS row_count, any_value(k.track_name) AS kept_track_name,
       any_value(k.artist_name) AS kept_artist_name
FROM s JOIN k ON k.track_id = s.track_id AND k.rn = 1
GROUP BY s.track_id HAVING count(*) >= 2
"""

PROFILE_CONFLICTS = """
WITH p AS (SELECT * FROM profile_feed WHERE user_name IS NOT NULL AND user_name <> '#id'),
v AS (SELECT run_date, user_name, gender, age, country, registered, count(*) AS n FROM p GROUP BY ALL)
SELECT run_date, user_name, sum(n) AS row_count, count(*) AS versions FROM v GROUP BY 1, 2 HAVING sum(n) > 1
"""

CONFORM_PROFILE_TYPES = f"""
WITH p AS (SELECT * FROM profile_feed WHERE user_name IS DISTINCT FROM '#id')
SELECT run_date, user_name, 'user_name' AS column_name, user_name AS bad_value, 'missing' AS rule
  FROM p WHERE user_name IS NULL
UNION ALL SELECT run_date, user_name, 'user_name', user_name, 'too_long' FROM p WHERE length(user_name) > 255
UNION ALL SELECT run_date, user_name, 'gender', gender, 'too_long' FROM p WHERE length(gender) > 1
UNION ALL SELECT run_date, user_name, 'age', age, 'not_integer' FROM p WHERE age IS NOT NULL AND {_age('age')} IS NULL
UNION ALL SELECT run_date, user_name, 'country', country, 'too_long' FROM p WHERE length(country) > 100
UNION ALL SELECT run_date, user_name, 'registered', registered, 'not_date' FROM p
  WHERE registered IS NOT NULL AND {_registered('registered')} IS NULL
"""

ORPHAN_LISTENS = f"""
WITH lr AS (
  SELECT run_date, user_name, track_id, listened_at FROM listen_feed
  WHERE user_name IS NOT NULL AND track_id IS NOT NULL AND {_ts('listened_at')} IS NOT NULL),
l AS (SELECT user_name, track_id, listened_at AS listened_at_text, min(run_date) AS first_run_date FROM lr GROUP BY 1, 2, 3),
pfirst AS (
  SELECT user_name, min(run_date) AS profile_run_date FROM profile_feed
  WHERE user_name IS NOT NULL AND user_name <> '#id' GROUP BY 1)
SELECT l.user_name, l.track_id, l.listened_at_text, l.first_run_date, pfirst.profile_run_date
FROM l LEFT JOIN pfirst USING (user_name)
WHERE l.user_name NOT IN (SELECT user_name FROM user_store)
  AND (pfirst.profile_run_date IS NULL OR pfirst.profile_run_date > l.first_run_date)
"""

QUARANTINED_LISTEN_ROWS = _STATE + f""",
raw AS (
  SELECT run_date, user_name, track_id, listened_at, {_ts('listened_at')} AS ts, {_uuid5('user_name')} AS uid
  FROM listen_feed),
rr AS (
  SELECT raw.*, uf.f AS uf, tf.f AS tf, raw.run_date IN (SELECT run_date FROM ok_days) AS pub
  FROM raw LEFT JOIN user_from uf ON uf.id = raw.uid LEFT JOIN track_from tf ON tf.id = raw.track_id),
q AS (
  SELECT run_date, user_name, track_id, listened_at,
    CASE WHEN user_name IS NULL THEN 'no_user_name' WHEN track_id IS NULL THEN 'no_track_id'
         WHEN listened_at IS NULL THEN 'no_time' WHEN ts IS NULL THEN 'bad_time'
         WHEN uf IS NULL OR uf > run_date THEN 'no_user' WHEN tf IS NULL OR tf > run_date THEN 'no_track'
         WHEN NOT pub THEN 'failed_gate' END AS reason
  FROM rr)
SELECT * FROM q WHERE reason IS NOT NULL
"""

USER_PROFILE_CHANGES = _STATE + """,
seq AS (
  SELECT id, user_name, '00000000' AS run_date, gender, age, country, registered FROM user_store
  UNION ALL SELECT id, user_name, run_date, gender, age, country, registered FROM ul),
lg AS (
  SELECT *, lag(gender) OVER w AS og, lag(age) OVER w AS oa, lag(country) OVER w AS oc,
         lag(registered) OVER w AS orr, lag(run_date) OVER w AS pr
  FROM seq WINDOW w AS (PARTITION BY id ORDER BY run_date))
SELECT user_name, run_date, 'gender' AS column_name, og AS old_value, gender AS new_value FROM lg
  WHERE pr IS NOT NULL AND og IS DISTINCT FROM gender
UNION ALL SELECT user_name, run_date, 'age', CAST(oa AS VARCHAR), CAST(age AS VARCHAR) FROM lg
  WHERE pr IS NOT NULL AND oa IS DISTINCT FROM age
UNION ALL SELECT user_name, run_date, 'country', oc, country FROM lg WHERE pr IS NOT NULL AND oc IS DISTINCT FROM country
UNION ALL SELECT user_name, run_date, 'registered', strftime(orr, '%Y-%m-%d'), strftime(registered, '%Y-%m-%d') FROM lg
  WHERE pr IS NOT NULL AND orr IS DISTINCT FROM registered
"""

# ---- reports over the stored tables ------------------------------------------------

USERS_WITHOUT_LISTENS = _STATE + """
SELECT id, user_name, registered FROM users WHERE id NOT IN (SELECT user_id FROM listens)
"""

COHORT_ACTIVITY_BY_REGISTRATION_YEAR = _STATE + """,
per_user AS (SELECT user_id, count(*) AS n FROM listens GROUP BY 1)
SELECT CAST(year(registered) AS INTEGER) AS registered_year, count(*) AS users, count(per_user.n) AS listening_users,
       coalesce(sum(per_user.n), 0) AS listens
FROM users LEFT JOIN per_user ON per_user.user_id = users.id GROUP BY 1
"""

ENRICHED_LISTENS = _STATE + """
SELECT l.id AS listen_id, u.user_name, u.country, t.track_name, t.artist_name, t.artist_id, l.listened_at, l.date
FROM listens l JOIN users u ON u.id = l.user_id JOIN tracks t ON t.id = l.track_id
"""

DAILY_TO_WEEKLY_ACTIVE_RATIO = _STATE + _AUD + """,
da AS (SELECT date, count(DISTINCT user_id) AS daily_active FROM listens GROUP BY date)
SELECT a.date, daily_active, number_active_users AS weekly_active, daily_active / number_active_users AS ratio
FROM aud a JOIN da USING (date)
"""

ACTIVE_USERS_DAILY_BY_COUNTRY = _STATE + """,
luc AS (SELECT DISTINCT l.user_id, l.date, u.country FROM listens l JOIN users u ON u.id = l.user_id),
obs AS (SELECT DISTINCT date FROM listens),
ctry AS (SELECT DISTINCT country FROM luc),
x AS (
  SELECT o.date, c.country,
    (SELECT count(DISTINCT user_id) FROM luc WHERE luc.country IS NOT DISTINCT FROM c.country
       AND luc.date BETWEEN o.date - INTERVAL 6 DAY AND o.date) AS active_users
  FROM obs o, ctry c)
SELECT * FROM x WHERE active_users > 0
"""

NARROW_TRACK_NAME_COLUMNS = _STATE + """
SELECT 'track_name' AS column_name, CAST(max(length(track_name)) AS INTEGER) AS max_chars,
       count(*) FILTER (WHERE length(track_name) > 255) AS too_long,
       count(*) FILTER (WHERE length(track_name) > 255) = 0 AS narrowed
FROM tracks
UNION ALL
SELECT 'artist_name', CAST(max(length(artist_name)) AS INTEGER), count(*) FILTER (WHERE length(artist_name) > 255),
       count(*) FILTER (WHERE length(artist_name) > 255) = 0
FROM tracks
"""

_LAST_RUN_DATE = "(SELECT max(run_date) FROM (SELECT run_date FROM listen_feed UNION SELECT run_date FROM profile_feed))"

CONSTRAINT_REPORT = _state(f"run_date < {_LAST_RUN_DATE}") + f""",
dlf AS (SELECT * FROM listen_feed WHERE run_date = {_LAST_RUN_DATE}),
dpf AS (SELECT * FROM profile_feed WHERE run_date = {_LAST_RUN_DATE}),
dpu AS (
  SELECT user_name, gender, age, country, registered,
         row_number() OVER (PARTITION BY user_name ORDER BY gender ASC NULLS LAST, age ASC NULLS LAST,
                            country ASC NULLS LAST, registered ASC NULLS LAST) AS rn
  FROM dpf WHERE user_name IS DISTINCT FROM '#id' AND user_name IS NOT NULL),
dbu AS (SELECT {_uuid5('user_name')} AS id, user_name, gender, country FROM dpu WHERE rn = 1),
dpt AS (
  SELECT track_id, track_name,
         row_number() OVER (PARTITION BY track_id ORDER BY track_name ASC NULLS LAST, artist_name ASC NULLS LAST,
                            artist_id ASC NULLS LAST) AS rn
  FROM dlf WHERE track_id IS NOT NULL),
dbt AS (SELECT track_id AS id, track_name, track_id FROM dpt WHERE rn = 1),
dbl AS (
  SELECT DISTINCT {_uuid5("user_name || ' ' || track_id || ' ' || listened_at")} AS id, {_uuid5('user_name')} AS user_id,
         track_id, {_ts('listened_at')} AS listened_at
  FROM dlf WHERE user_name IS NOT NULL AND track_id IS NOT NULL AND {_ts('listened_at')} IS NOT NULL),
cu AS (
  SELECT coalesce(n.id, s.id) AS id,
         CASE WHEN n.id IS NOT NULL THEN n.user_name ELSE s.user_name END AS user_name,
         CASE WHEN n.id IS NOT NULL THEN n.gender ELSE s.gender END AS gender,
         CASE WHEN n.id IS NOT NULL THEN n.country ELSE s.country END AS country
  FROM users s FULL JOIN dbu n ON s.id = n.id),
ct AS (
  SELECT coalesce(n.id, s.id) AS id,
         CASE WHEN n.id IS NOT NULL THEN n.track_name ELSE s.track_name END AS track_name,
         CASE WHEN n.id IS NOT NULL THEN n.track_id ELSE s.track_id END AS track_id
  FROM tracks s FULL JOIN dbt n ON s.id = n.id),
cl AS (
  SELECT coalesce(s.id, n.id) AS id,
         CASE WHEN s.id IS NOT NULL THEN s.user_id ELSE n.user_id END AS user_id,
         CASE WHEN s.id IS NOT NULL THEN s.track_id ELSE n.track_id END AS track_id,
         CASE WHEN s.id IS NOT NULL THEN s.listened_at ELSE n.listened_at END AS listened_at,
         CASE WHEN s.id IS NOT NULL THEN s.date ELSE CAST(n.listened_at AS DATE) END AS date
  FROM listens s FULL JOIN dbl n ON s.id = n.id)
SELECT 'users' AS table_name, 'id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM cu WHERE id IS NULL) AS failures
UNION ALL SELECT 'users', 'user_name', 'not_null', (SELECT count(*) FROM cu WHERE user_name IS NULL)
UNION ALL SELECT 'users', 'user_name', 'max_length', (SELECT count(*) FROM cu WHERE length(user_name) > 255)
UNION ALL SELECT 'users', 'gender', 'max_length', (SELECT count(*) FROM cu WHERE length(gender) > 1)
UNION ALL SELECT 'users', 'country', 'max_length', (SELECT count(*) FROM cu WHERE length(country) > 100)
UNION ALL SELECT 'users', 'id', 'unique',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cu WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'users', 'user_name', 'unique',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cu WHERE user_name IS NOT NULL GROUP BY user_name
                                    HAVING count(*) > 1))
UNION ALL SELECT 'tracks', 'id', 'not_null', (SELECT count(*) FROM ct WHERE id IS NULL)
UNION ALL SELECT 'tracks', 'track_name', 'not_null', (SELECT count(*) FROM ct WHERE track_name IS NULL)
UNION ALL SELECT 'tracks', 'track_id', 'not_null', (SELECT count(*) FROM ct WHERE track_id IS NULL)
UNION ALL SELECT 'tracks', 'id', 'unique',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ct WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'listens', 'id', 'not_null', (SELECT count(*) FROM cl WHERE id IS NULL)
UNION ALL SELECT 'listens', 'user_id', 'not_null', (SELECT count(*) FROM cl WHERE user_id IS NULL)
UNION ALL SELECT 'listens', 'track_id', 'not_null', (SELECT count(*) FROM cl WHERE track_id IS NULL)
UNION ALL SELECT 'listens', 'listened_at', 'not_null', (SELECT count(*) FROM cl WHERE listened_at IS NULL)
UNION ALL SELECT 'listens', 'date', 'not_null', (SELECT count(*) FROM cl WHERE date IS NULL)
UNION ALL SELECT 'listens', 'id', 'unique',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cl WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'listens', 'user_id', 'foreign_key',
  (SELECT count(*) FROM cl WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM cu WHERE id IS NOT NULL))
UNION ALL SELECT 'listens', 'track_id', 'foreign_key',
  (SELECT count(*) FROM cl WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM ct WHERE id IS NOT NULL))
"""

# ---- schema evolution --------------------------------------------------------------

RESTORE_NOT_NULL_LEGACY_TRACKS = """
SELECT 'release_msid' AS column_name, count(*) FILTER (WHERE release_msid IS NULL) AS nulls,
       count(*) FILTER (WHERE release_msid IS NULL) = 0 AS tightened FROM legacy_tracks
UNION ALL
SELECT 'release_name', count(*) FILTER (WHERE release_name IS NULL), count(*) FILTER (WHERE release_name IS NULL) = 0
FROM legacy_tracks
"""

MIGRATE_TRACKS_SCHEMA = """
SELECT id, track_name, id AS track_id, artist_name, CAST(NULL AS VARCHAR) AS artist_id, date_created, last_updated
FROM legacy_tracks
"""

MIGRATE_USERS_ADD_PROFILE_COLUMNS = """
SELECT id, user_name, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS country,
       CAST(NULL AS DATE) AS registered, date_created, last_updated
FROM user_store
"""

READ_RUN_DATE_SNAPSHOT = """
SELECT user_name, listened_at, artist_id, artist_name, track_id, track_name, run_date FROM listen_feed
WHERE run_date = (SELECT max(run_date) FROM listen_feed)
"""

INGEST_RAW_ZONE = f"""
SELECT user_name, listened_at, artist_id, artist_name, track_id, track_name FROM listen_feed
WHERE run_date = {_LAST_RUN_DATE}
"""

# ---- streaming results, stated over the whole feed ---------------------------------

STREAM_INGEST_LISTEN_FEED = """
SELECT user_name, listened_at, artist_id, artist_name, track_id, track_name, run_date FROM listen_feed
"""

STREAM_LISTENS_UPSERT = _feeds() + _BUILDS + """
SELECT id, any_value(user_id) AS user_id, any_value(track_id) AS track_id, any_value(listened_at) AS listened_at,
       any_value(date) AS date, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM bl GROUP BY id
"""

STREAM_LISTENS_PER_DAY = LISTENS_PER_DAY

STREAM_ACTIVE_USERS_DAILY = _VALID + """,
ud AS (SELECT DISTINCT user_name, date FROM v),
obs AS (SELECT DISTINCT date FROM v)
SELECT o.date, (SELECT count(DISTINCT user_name) FROM ud WHERE ud.date BETWEEN o.date - INTERVAL 6 DAY AND o.date)
       AS active_users
FROM obs o
"""

STREAM_FIRST_SONG_EACH_USER = f"""
WITH r AS (
  SELECT user_name, track_id, track_name, {_ts('listened_at')} AS listened_at FROM listen_feed
  WHERE user_name IS NOT NULL AND track_id IS NOT NULL),
v AS (SELECT * FROM r WHERE listened_at IS NOT NULL),
m AS (SELECT user_name, min(listened_at) AS m FROM v GROUP BY user_name)
SELECT v.user_name, v.track_id, min(v.track_name) AS track_name, v.listened_at
FROM v JOIN m ON m.user_name = v.user_name AND m.m = v.listened_at
GROUP BY v.user_name, v.track_id, v.listened_at
"""

STREAM_USER_PROFILES_UPSERT = LOAD_USERS

# A gap of exactly 30 minutes still joins two listens.
LISTENING_SESSIONS = _VALID + """,
marked AS (
  SELECT *, coalesce(listened_at > lag(listened_at) OVER w + INTERVAL 30 MINUTE, TRUE) AS begins
  FROM v WINDOW w AS (PARTITION BY user_name ORDER BY listened_at)),
numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_name ORDER BY listened_at) AS session FROM marked)
SELECT user_name, min(listened_at) AS session_start, max(listened_at) AS session_end, count(*) AS listens,
       count(DISTINCT track_id) AS distinct_tracks
FROM numbered GROUP BY user_name, session
"""

RECOVER_UNIDENTIFIED_LISTENS = _feeds() + _BUILDS + f""",
named AS (
  SELECT DISTINCT user_name, listened_at, {_ts('listened_at')} AS ts, track_name, artist_name
  FROM lf WHERE track_id IS NULL AND user_name IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL
    AND {_ts('listened_at')} IS NOT NULL),
known AS (
  SELECT track_name, artist_name, any_value(track_id) AS track_id FROM lf WHERE track_id IS NOT NULL
  GROUP BY track_name, artist_name HAVING count(DISTINCT track_id) = 1),
found AS (
  SELECT n.*, coalesce(k.track_id, {_uuid5("n.artist_name || chr(9) || n.track_name")}) AS track_id,
         k.track_id IS NOT NULL AS matched
  FROM named n LEFT JOIN known k ON k.track_name = n.track_name AND k.artist_name = n.artist_name),
made AS (
  SELECT DISTINCT {_uuid5("user_name || ' ' || track_id || ' ' || listened_at")} AS id, {_uuid5('user_name')} AS user_id,
         track_id, ts AS listened_at, CAST(ts AS DATE) AS date, matched
  FROM found)
SELECT * FROM made WHERE id NOT IN (SELECT id FROM bl)
"""

LISTENS_WITH_PROFILE_THEN = _STATE + """,
versions AS (
  SELECT id, '00000000' AS f, gender, age, country FROM user_store
  UNION ALL SELECT id, run_date, gender, age, country FROM ul)
SELECT l.id AS listen_id, l.user_id, l.listened_at, v.gender, v.age, v.country, v.id IS NOT NULL AS profile_known
FROM listens l LEFT JOIN versions v ON v.id = l.user_id AND v.f = (
  SELECT max(f) FROM versions w WHERE w.id = l.user_id AND w.f <= strftime(l.date, '%Y%m%d'))
"""

ACTIVE_USERS_ANY_SPAN = _STATE + """,
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH))
              AS DATE) AS m FROM listens),
spans AS (SELECT a.m AS first_day, last_day(b.m) AS last_day FROM months a JOIN months b ON a.m <= b.m)
SELECT first_day, last_day,
       (SELECT count(DISTINCT user_id) FROM listens WHERE date BETWEEN first_day AND last_day) AS active_users
FROM spans
"""

_HELD = """,
landed AS (
  SELECT bl.*, uf.f AS user_from, tf.f AS track_from
  FROM bl JOIN user_from uf ON uf.id = bl.user_id JOIN track_from tf ON tf.id = bl.track_id
  WHERE bl.run_date IN (SELECT run_date FROM ok_days))
"""
RELEASE_HELD_LISTENS = _STATE + _HELD + """
SELECT id, any_value(user_id) AS user_id, any_value(track_id) AS track_id, any_value(listened_at) AS listened_at,
       any_value(date) AS date, min(run_date) AS held_since, any_value(greatest(user_from, track_from)) AS released_on
FROM landed WHERE id NOT IN (SELECT id FROM listens) GROUP BY id
"""

UNDO_RUN_DATES = _state("run_date NOT BETWEEN '20240101' AND '20240131'") + "SELECT * FROM listens"

LISTENS_BY_MONTH_AND_COUNTRY = _STATE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, country, count(*) AS listens, count(DISTINCT user_id) AS listeners
FROM listens JOIN users ON users.id = listens.user_id GROUP BY 1, 2
"""

# Listening sessions of the rows that landed 0 to 7 days after the day they were played.
STREAM_LISTENING_SESSIONS = LISTENING_SESSIONS.replace(
    "  FROM listen_feed\n  WHERE ",
    f"  FROM listen_feed\n  WHERE date_diff('day', CAST({_ts('listened_at')} AS DATE), CAST(strptime(run_date, '%Y%m%d') AS DATE)) "
    "BETWEEN 0 AND 7 AND ",
)
