"""Reference SQL for the job entry points, as DuckDB queries over the same tables.

Each statement states what a job returns in plain SQL over the tables
registered as views under their names (``raw_events``, ``late_events``,
``warehouse_events``, ``events``, ``run_markers``, ``load_requests``,
``csv_lines``).  Sessionizing is written the textbook way -- ``lag`` to the
previous time, a boundary flag, a running maximum of boundary times -- which
is independent of how the Spark jobs run it.  The tests compare each job with
its statement; jobs whose result is approximate or not fixed have none.
"""

from __future__ import annotations

# A good raw time: exactly 'yyyy-MM-dd HH:mm:ss', optionally followed by ' UTC', naming a real instant.
GOOD_TIME = (
    r"(regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?') "
    r"AND try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
EPOCH_SECONDS = r"epoch_us(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')) // 1000000"
KST_OFFSET_SECONDS = 32400


def valid_cte(source: str, name: str) -> str:
    """Valid rows of a raw table with ``t``, UTC epoch seconds."""
    return (
        f"{name} AS (SELECT *, {EPOCH_SECONDS} AS t FROM {source} "
        f"WHERE coalesce({GOOD_TIME}, false) AND user_id IS NOT NULL)"
    )


def sessions_cte(valid: str, name: str, gap_seconds: int = 300) -> str:
    """Rows of ``valid`` with ``start_t`` (session start) and ``event_date`` (KST day)."""
    return (
        f"{name}_b AS (SELECT *, CASE WHEN coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) "
        f">= {gap_seconds}, true) THEN t END AS opens FROM {valid}), "
        f"{name} AS (SELECT *, max(opens) OVER (PARTITION BY user_id ORDER BY t) AS start_t, "
        f"CAST(make_timestamp((t + {KST_OFFSET_SECONDS}) * 1000000) AS DATE) AS event_date FROM {name}_b)"
    )


CURATED_SELECT = (
    "make_timestamp(t * 1000000) AS event_time_utc, "
    f"make_timestamp((t + {KST_OFFSET_SECONDS}) * 1000000) AS event_time_kst, "
    "event_type, product_id, category_id, category_code, brand, price, user_id, "
    "user_session AS source_user_session, "
    "CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR) AS session_id, "
    f"make_timestamp((start_t + {KST_OFFSET_SECONDS}) * 1000000) AS session_start_kst, "
    "event_date"
)
RAW_NINE = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"
WEEK = "strftime(date_trunc('week', event_date), '%Y-%m-%d')"
KST_DATE = f"CAST(make_timestamp((t + {KST_OFFSET_SECONDS}) * 1000000) AS DATE)"

RAW_SESSIONS = f"WITH {valid_cte('raw_events', 'v')}, {sessions_cte('v', 's')}"

SESSIONIZE_SQL = f"{RAW_SESSIONS} SELECT {CURATED_SELECT} FROM s"

SESSIONIZE_LONG_GAP_SQL = f"WITH {valid_cte('raw_events', 'v')}, {sessions_cte('v', 's', 21600)} SELECT {CURATED_SELECT} FROM s"

LOAD_RANGE_SQL = f"{SESSIONIZE_SQL} WHERE event_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-07'"

PREVIOUS_EVENT_SQL = (
    f"WITH {valid_cte('raw_events', 'v')} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    "make_timestamp(lag(t) OVER (PARTITION BY user_id ORDER BY t) * 1000000) AS previous_time_utc FROM v"
)

EVENT_GAP_SQL = (
    f"WITH {valid_cte('raw_events', 'v')} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    "t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap_seconds FROM v"
)

SESSION_BOUNDARY_SQL = (
    f"WITH {valid_cte('raw_events', 'v')} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    "CAST(CASE WHEN coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) >= 300, true) THEN 1 ELSE 0 END AS INTEGER) "
    "AS boundary FROM v"
)

SESSION_ORDINAL_SQL = (
    f"{RAW_SESSIONS} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    "CAST(sum(CASE WHEN opens IS NULL THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY t) AS BIGINT) AS session_ordinal FROM s"
)

SESSION_START_SQL = (
    f"{RAW_SESSIONS} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    "make_timestamp(start_t * 1000000) AS session_start_utc FROM s"
)

PARSE_EVENT_TIME_SQL = (
    f"SELECT event_time, CASE WHEN coalesce({GOOD_TIME}, false) "
    "THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time_utc FROM raw_events"
)

EVENT_TIME_FORMAT_AUDIT_SQL = (
    "SELECT CASE WHEN event_time IS NULL THEN 'null' "
    f"WHEN NOT coalesce({GOOD_TIME}, false) THEN 'malformed' "
    "WHEN suffix(event_time, ' UTC') THEN 'utc_suffix' ELSE 'no_suffix' END AS format, "
    "count(*) AS rows FROM raw_events GROUP BY 1"
)

VALID_EVENTS_SQL = f"WITH {valid_cte('raw_events', 'v')} SELECT {RAW_NINE}, make_timestamp(t * 1000000) AS event_time_utc FROM v"

QUARANTINE_SQL = (
    f"SELECT * FROM (SELECT {RAW_NINE}, CASE WHEN event_time IS NULL THEN 'null_time' "
    f"WHEN NOT coalesce({GOOD_TIME}, false) THEN 'bad_time' WHEN user_id IS NULL THEN 'null_user' END AS reason "
    "FROM raw_events) WHERE reason IS NOT NULL"
)

DUPLICATE_ROWS_SQL = f"SELECT {RAW_NINE}, count(*) AS copies FROM raw_events GROUP BY ALL HAVING count(*) > 1"

LOCAL_TIME_SQL = (
    f"WITH {valid_cte('raw_events', 'v')} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    f"make_timestamp((t + {KST_OFFSET_SECONDS}) * 1000000) AS event_time_kst, {KST_DATE} AS event_date FROM v"
)

LOCAL_DATE_SQL = f"WITH {valid_cte('raw_events', 'v')} SELECT {KST_DATE} AS event_date, count(*) AS rows FROM v GROUP BY 1"

TIE_GROUPS_SQL = (
    f"WITH {valid_cte('raw_events', 'v')} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    f"count(*) AS rows, count(DISTINCT ({RAW_NINE})) AS distinct_rows FROM v GROUP BY user_id, t HAVING count(*) >= 2"
)

HOT_USERS_SQL = (
    f"WITH {valid_cte('raw_events', 'v')}, u AS (SELECT user_id, count(*) AS events FROM v GROUP BY 1) "
    "SELECT user_id, events, events / (SELECT count(*) FROM v) AS share FROM u "
    "WHERE events / (SELECT count(*) FROM v) >= 0.01"
)

WEEKLY_EVENTS_BY_TYPE_SQL = (
    f"WITH {valid_cte('raw_events', 'v')}, d AS (SELECT *, {KST_DATE} AS event_date FROM v) "
    f"SELECT {WEEK} AS week_start_kst, event_type, count(*) AS events, count(DISTINCT user_id) AS users "
    "FROM d GROUP BY 1, 2"
)

SESSIONS_OF_RAW = (
    f"{RAW_SESSIONS}, per AS (SELECT user_id, start_t, min(t) AS first_t, max(t) AS last_t, count(*) AS events, "
    "min(event_date) AS first_event_date, max(event_date) AS last_event_date FROM s GROUP BY user_id, start_t)"
)

SESSION_SUMMARY_SQL = (
    f"{SESSIONS_OF_RAW} SELECT CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR) AS session_id, user_id, "
    "make_timestamp(first_t * 1000000) AS session_start_utc, make_timestamp(last_t * 1000000) AS session_end_utc, "
    "events, last_t - first_t AS duration_seconds, first_event_date, last_event_date, "
    "CAST(date_diff('day', first_event_date, last_event_date) + 1 AS INTEGER) AS days_spanned FROM per"
)

SESSION_IDS_SQL = (
    f"{RAW_SESSIONS} SELECT DISTINCT CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR) AS session_id, user_id, "
    f"make_timestamp(start_t * 1000000) AS session_start_utc, "
    f"make_timestamp((start_t + {KST_OFFSET_SECONDS}) * 1000000) AS session_start_kst FROM s"
)

EVENTS_PER_SESSION_HISTOGRAM_SQL = f"{SESSIONS_OF_RAW} SELECT events, count(*) AS sessions FROM per GROUP BY 1"

SESSION_DURATION_HISTOGRAM_SQL = (
    f"{SESSIONS_OF_RAW} SELECT (last_t - first_t) // 60 AS duration_minutes, count(*) AS sessions FROM per GROUP BY 1"
)

SESSIONS_CROSSING_DAYS_SQL = (
    f"{SESSIONS_OF_RAW} SELECT CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR) AS session_id, user_id, "
    "first_event_date, last_event_date, date_trunc('week', first_event_date) <> date_trunc('week', last_event_date) "
    "AS crosses_week FROM per WHERE first_event_date <> last_event_date"
)


def _gap_row(gap_minutes: int) -> str:
    return (
        f"(WITH {valid_cte('raw_events', 'v')}, {sessions_cte('v', 's', gap_minutes * 60)}, "
        "per AS (SELECT user_id, start_t, min(event_date) AS d0, max(event_date) AS d1 FROM s GROUP BY 1, 2) "
        f"SELECT CAST({gap_minutes} AS INTEGER) AS gap_minutes, count(*) AS sessions, "
        "count(*) FILTER (WHERE d0 <> d1) AS crossing_day, "
        "count(*) FILTER (WHERE date_trunc('week', d0) <> date_trunc('week', d1)) AS crossing_week FROM per)"
    )


GAP_SENSITIVITY_SQL = " UNION ALL ".join(_gap_row(g) for g in (5, 30, 360))

SESSION_FUNNEL_SQL = (
    f"{RAW_SESSIONS}, k AS (SELECT user_id, start_t, t, lower(trim(event_type)) AS kind FROM s), "
    "a0 AS (SELECT user_id, start_t, min(t) FILTER (WHERE kind = 'view') AS v FROM k GROUP BY 1, 2), "
    "a1 AS (SELECT a0.user_id, a0.start_t, a0.v, min(k.t) FILTER (WHERE k.kind = 'cart' AND k.t >= a0.v) AS c "
    "FROM a0 JOIN k USING (user_id, start_t) GROUP BY 1, 2, 3), "
    "a2 AS (SELECT a1.user_id, a1.start_t, a1.v, a1.c, min(k.t) FILTER (WHERE k.kind = 'purchase' AND k.t >= a1.c) AS p "
    "FROM a1 JOIN k USING (user_id, start_t) GROUP BY 1, 2, 3, 4) "
    f"SELECT CAST(make_timestamp((start_t + {KST_OFFSET_SECONDS}) * 1000000) AS DATE) AS start_date, count(*) AS sessions, "
    "count(v) AS view_sessions, count(c) AS cart_sessions, count(p) AS purchase_sessions FROM a2 GROUP BY 1"
)

SESSION_CONVERSION_BY_CATEGORY_SQL = (
    f"{RAW_SESSIONS}, k AS (SELECT split_part(category_code, '.', 1) AS top_category, user_id, start_t, "
    "bool_or(lower(trim(event_type)) = 'view') AS viewed, bool_or(lower(trim(event_type)) = 'purchase') AS bought "
    "FROM s GROUP BY 1, 2, 3) "
    "SELECT top_category, count(*) FILTER (WHERE viewed) AS viewing_sessions, "
    "count(*) FILTER (WHERE bought) AS buying_sessions, "
    "count(*) FILTER (WHERE viewed AND bought) AS viewing_and_buying_sessions FROM k GROUP BY 1"
)

DAILY_ACTIVE_USERS_SQL = (
    f"{RAW_SESSIONS} SELECT event_date, count(DISTINCT user_id) AS dau_users, "
    "count(DISTINCT CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR)) AS dau_sessions FROM s GROUP BY 1"
)

DAILY_SESSIONS_STARTED_SQL = (
    f"{SESSIONS_OF_RAW} SELECT first_event_date AS start_date, count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events "
    "FROM per GROUP BY 1"
)

USER_ACTIVITY_SUMMARY_SQL = (
    f"{RAW_SESSIONS} SELECT user_id, count(*) AS events, count(DISTINCT start_t) AS sessions, "
    "count(DISTINCT event_date) AS active_days, make_timestamp(min(t) * 1000000) AS first_event_utc, "
    "make_timestamp(max(t) * 1000000) AS last_event_utc FROM s GROUP BY 1"
)

WEEKLY_ACTIVITY_FROM_RAW_SQL = (
    f"{RAW_SESSIONS} SELECT {WEEK} AS week_start_kst, count(DISTINCT user_id) AS wau_users, "
    "count(DISTINCT CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR)) AS wau_sessions "
    "FROM s GROUP BY 1 ORDER BY 1"
)

WEEKLY_ACTIVITY_FROM_EVENTS_SQL = (
    "WITH e AS (SELECT user_id, epoch_us(date_trunc('second', ts)) // 1000000 AS t FROM events "
    f"WHERE ts IS NOT NULL AND user_id IS NOT NULL), {sessions_cte('e', 's')} "
    f"SELECT {WEEK} AS week_start_kst, count(DISTINCT user_id) AS wau_users, "
    "count(DISTINCT CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR)) AS wau_sessions "
    "FROM s GROUP BY 1 ORDER BY 1"
)

VALID_DAYS = f"WITH {valid_cte('raw_events', 'v')}, d AS (SELECT user_id, {KST_DATE} AS event_date FROM v)"

MONTHLY_ACTIVE_USERS_SQL = f"{VALID_DAYS} SELECT strftime(event_date, '%Y-%m') AS month, count(DISTINCT user_id) AS mau_users FROM d GROUP BY 1"

ROLLING_7DAY_ACTIVE_USERS_SQL = (
    f"{VALID_DAYS}, spine AS (SELECT CAST(unnest(generate_series(CAST(min(event_date) AS TIMESTAMP), "
    "CAST(max(event_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date FROM d) "
    "SELECT spine.event_date, count(DISTINCT d.user_id) AS users_7d FROM spine LEFT JOIN d "
    "ON d.event_date BETWEEN spine.event_date - INTERVAL 6 DAY AND spine.event_date GROUP BY 1"
)

WEEKLY_NEW_USERS_SQL = (
    f"{VALID_DAYS}, w AS (SELECT DISTINCT user_id, date_trunc('week', event_date) AS wk FROM d), "
    "f AS (SELECT user_id, min(wk) AS wk FROM w GROUP BY 1), "
    "a AS (SELECT wk, count(*) AS active_users FROM w GROUP BY 1), n AS (SELECT wk, count(*) AS new_users FROM f GROUP BY 1) "
    "SELECT strftime(a.wk, '%Y-%m-%d') AS week_start_kst, active_users, coalesce(new_users, 0) AS new_users, "
    "active_users - coalesce(new_users, 0) AS returning_users FROM a LEFT JOIN n USING (wk)"
)

WEEKLY_RETENTION_SQL = (
    f"{VALID_DAYS}, w AS (SELECT DISTINCT user_id, date_trunc('week', event_date) AS wk FROM d) "
    "SELECT strftime(a.wk, '%Y-%m-%d') AS week_start_kst, count(*) AS active_users, count(b.user_id) AS retained_users, "
    "count(b.user_id) / count(*) AS retention FROM w a LEFT JOIN w b ON a.user_id = b.user_id "
    "AND b.wk = a.wk + INTERVAL 7 DAY GROUP BY a.wk"
)

WEEKLY_COHORT_RETENTION_SQL = (
    f"{VALID_DAYS}, w AS (SELECT DISTINCT user_id, date_trunc('week', event_date) AS wk FROM d), "
    "f AS (SELECT user_id, min(wk) AS cohort FROM w GROUP BY 1), "
    "sizes AS (SELECT cohort, count(*) AS cohort_users FROM f GROUP BY 1) "
    "SELECT strftime(f.cohort, '%Y-%m-%d') AS cohort_week, CAST(date_diff('day', f.cohort, w.wk) // 7 AS INTEGER) AS week_offset, "
    "any_value(cohort_users) AS cohort_users, count(*) AS active_users, count(*) / any_value(cohort_users) AS active_share "
    "FROM w JOIN f USING (user_id) JOIN sizes USING (cohort) GROUP BY f.cohort, 2"
)

REPORT_RANGE = "event_date BETWEEN DATE '2025-02-15' AND DATE '2025-03-01'"

WEEKLY_REPORT_SQL = (
    f"SELECT {WEEK} AS week_start_kst, count(DISTINCT user_id) AS wau_users, count(DISTINCT session_id) AS wau_sessions "
    f"FROM warehouse_events WHERE {REPORT_RANGE} GROUP BY 1 ORDER BY 1"
)

WAU_BY_USER_SQL = (
    f"SELECT {WEEK} AS week_start_kst, count(DISTINCT user_id) AS wau_users FROM warehouse_events "
    f"WHERE {REPORT_RANGE} GROUP BY 1 ORDER BY 1"
)

WAU_BY_SESSION_SQL = (
    f"SELECT {WEEK} AS week_start_kst, count(DISTINCT session_id) AS wau_sessions FROM warehouse_events "
    f"WHERE {REPORT_RANGE} GROUP BY 1 ORDER BY 1"
)

WEEKLY_VISITS_PER_USER_SQL = (
    f"SELECT {WEEK} AS week_start_kst, count(DISTINCT user_id) AS wau_users, count(DISTINCT session_id) AS wau_sessions, "
    "count(DISTINCT session_id) / count(DISTINCT user_id) AS visits_per_user FROM warehouse_events GROUP BY 1"
)

SESSIONS_PER_USER_SQL = (
    "SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS events FROM warehouse_events GROUP BY 1"
)

WEEK_START_SQL = f"SELECT DISTINCT event_date, {WEEK} AS week_start_kst FROM warehouse_events"

SESSION_ID_CHECK_SQL = (
    "SELECT * FROM (SELECT "
    "count(*) FILTER (WHERE session_id IS DISTINCT FROM CAST(user_id AS VARCHAR) || '_' || "
    f"CAST(CAST(epoch(session_start_kst) AS BIGINT) - {KST_OFFSET_SECONDS} AS VARCHAR)) AS session_id, "
    "count(*) FILTER (WHERE event_time_kst IS DISTINCT FROM (event_time_utc AT TIME ZONE 'UTC') + INTERVAL 9 HOUR) "
    "AS kst_shift, "
    "count(*) FILTER (WHERE event_date IS DISTINCT FROM CAST(event_time_kst AS DATE)) AS event_date, "
    "count(*) FILTER (WHERE session_start_kst > event_time_kst) AS start_order FROM warehouse_events) "
    "UNPIVOT (violations FOR \"check\" IN (session_id, kst_shift, event_date, start_order))"
)

SESSION_ID_DRIFT_SQL = (
    "WITH w AS (SELECT event_date AS stored_date, session_id AS stored_id, user_id, "
    "CAST(epoch(event_time_utc) AS BIGINT) AS t FROM warehouse_events), "
    f"{sessions_cte('w', 's')} SELECT stored_date AS event_date, count(*) AS rows, "
    "count(*) FILTER (WHERE stored_id IS DISTINCT FROM CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR)) "
    "AS drifted_rows FROM s GROUP BY 1"
)

LATE_EVENTS_AFFECTED_DAYS_SQL = (
    f"WITH {valid_cte('late_events', 'v')} SELECT {KST_DATE} AS event_date, count(*) AS late_rows, "
    "count(DISTINCT user_id) AS users FROM v GROUP BY 1"
)

OLD_NEW = (
    f"WITH {valid_cte('raw_events', 'rv')}, {valid_cte('late_events', 'lv')}, "
    "both_v AS (SELECT * FROM rv UNION ALL SELECT * FROM lv), "
    f"{sessions_cte('rv', 'o')}, {sessions_cte('both_v', 'n')}, "
    "ids AS (SELECT DISTINCT o.user_id, o.t, o.start_t AS old_t, n.start_t AS new_t FROM o "
    "JOIN (SELECT DISTINCT user_id, t, start_t FROM n) n ON o.user_id = n.user_id AND o.t = n.t)"
)

SESSION_ID_CHANGES_SQL = (
    f"{OLD_NEW} SELECT user_id, make_timestamp(t * 1000000) AS event_time_utc, "
    "CAST(user_id AS VARCHAR) || '_' || CAST(old_t AS VARCHAR) AS old_session_id, "
    "CAST(user_id AS VARCHAR) || '_' || CAST(new_t AS VARCHAR) AS new_session_id FROM ids WHERE old_t <> new_t"
)

LATE_RELOAD_CLOSURE_SQL = (
    f"{OLD_NEW}, changed AS (SELECT o.event_date, count(*) AS changed_rows FROM o JOIN ids "
    "ON o.user_id = ids.user_id AND o.t = ids.t WHERE ids.old_t <> ids.new_t GROUP BY 1), "
    f"late_days AS (SELECT DISTINCT CAST(make_timestamp((t + {KST_OFFSET_SECONDS}) * 1000000) AS DATE) AS event_date FROM lv) "
    "SELECT event_date, coalesce(changed_rows, 0) AS changed_rows FROM late_days FULL JOIN changed USING (event_date)"
)


def _backfill_row(lookback: int) -> str:
    lo = f"DATE '2025-04-21' - INTERVAL {lookback} DAY"
    return (
        f"(WITH {valid_cte('(SELECT * FROM raw_events UNION ALL SELECT * FROM late_events)', 'v')}, "
        f"d AS (SELECT *, {KST_DATE} AS day FROM v), {sessions_cte('d', 'f')}, "
        f"part AS (SELECT * FROM d WHERE day BETWEEN {lo} AND DATE '2025-04-30'), {sessions_cte('part', 'p')}, "
        "ps AS (SELECT DISTINCT user_id, t, start_t FROM p) "
        f"SELECT CAST({lookback} AS INTEGER) AS lookback_days, count(*) AS rows, "
        "count(*) FILTER (WHERE ps.start_t <> f.start_t) AS mismatched FROM f JOIN ps USING (user_id, t) "
        "WHERE f.day BETWEEN DATE '2025-04-21' AND DATE '2025-04-30')"
    )


BACKFILL_EQUIVALENCE_SQL = " UNION ALL ".join(_backfill_row(lb) for lb in (0, 1, 7))

LEDGER_PER_RUN = (
    "WITH per AS (SELECT run_id, "
    "arg_max(struct_pack(state := state, ts := ts, error := error), struct_pack(ts := ts, f := state = 'failed')) "
    "FILTER (WHERE state IN ('success', 'failed')) AS close, "
    "bool_or(state = 'recovered') AS recovered, "
    "min(ts) FILTER (WHERE state = 'started') AS started_at, "
    "arg_min(struct_pack(start_date := start_date, end_date := end_date, gap_minutes := gap_minutes, inputs := inputs), ts) "
    "FILTER (WHERE state = 'started') AS p_start, "
    "arg_min(struct_pack(start_date := start_date, end_date := end_date, gap_minutes := gap_minutes, inputs := inputs), ts) "
    "FILTER (WHERE start_date IS NOT NULL OR end_date IS NOT NULL OR gap_minutes IS NOT NULL OR inputs IS NOT NULL) AS p_any "
    "FROM run_markers GROUP BY run_id)"
)

RUN_STATUS_SQL = (
    f"{LEDGER_PER_RUN} SELECT run_id, coalesce(close.state, CASE WHEN recovered THEN 'recovered' END, 'started') AS state, "
    "started_at, close.ts AS finished_at, coalesce(p_start, p_any).start_date AS start_date, "
    "coalesce(p_start, p_any).end_date AS end_date, coalesce(p_start, p_any).gap_minutes AS gap_minutes, "
    "coalesce(p_start, p_any).inputs AS inputs, CASE WHEN close.state = 'failed' THEN close.error END AS error FROM per"
)

FIRST_STARTED = (
    "fs AS (SELECT run_id, min(ts) AS started_at, arg_min(start_date, ts) AS d0, arg_min(end_date, ts) AS d1 "
    "FROM run_markers WHERE state = 'started' GROUP BY 1)"
)

CRASHED_RUNS_SQL = (
    f"WITH {FIRST_STARTED}, closed AS (SELECT DISTINCT run_id FROM run_markers "
    "WHERE state IN ('success', 'failed', 'recovered')) "
    "SELECT run_id, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) "
    "AS day, started_at FROM fs WHERE run_id NOT IN (SELECT run_id FROM closed) AND d0 IS NOT NULL AND d1 IS NOT NULL "
    "AND started_at <= TIMESTAMPTZ '2025-05-07 00:00:00+00' - INTERVAL 6 HOUR"
)

DAY_LAST_LOADED_SQL = (
    f"WITH {FIRST_STARTED}, ok AS (SELECT run_id, max(ts) AS loaded_at FROM run_markers WHERE state = 'success' GROUP BY 1), "
    "days AS (SELECT fs.run_id, ok.loaded_at, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), "
    "INTERVAL 1 DAY)) AS DATE) AS day FROM fs JOIN ok USING (run_id) WHERE d0 IS NOT NULL AND d1 IS NOT NULL) "
    "SELECT day, arg_max(run_id, struct_pack(a := loaded_at, b := run_id)) AS run_id, max(loaded_at) AS loaded_at, "
    "count(DISTINCT run_id) AS successful_runs FROM days GROUP BY 1"
)

FAILED_RUN_ERRORS_SQL = (
    "WITH f AS (SELECT run_id, arg_max(error, ts) AS error, max(ts) AS ts FROM run_markers WHERE state = 'failed' GROUP BY 1), "
    "h AS (SELECT run_id, ts, error, trim(regexp_extract(coalesce(error, ''), '^[^\\r\\n]*')) AS head FROM f) "
    "SELECT CASE WHEN coalesce(error, '') = '' THEN '(none)' ELSE head END AS error_head, count(*) AS runs, max(ts) AS last_failed_at "
    "FROM h GROUP BY 1"
)

CONCURRENT_RUNS_SQL = (
    f"WITH {FIRST_STARTED}, span AS (SELECT run_id, min(ts) AS lo, max(ts) AS hi FROM run_markers GROUP BY 1), "
    "r AS (SELECT * FROM fs JOIN span USING (run_id) WHERE d0 IS NOT NULL AND d1 IS NOT NULL) "
    "SELECT a.run_id AS run_a, b.run_id AS run_b, "
    "CAST(date_diff('day', greatest(a.d0, b.d0), least(a.d1, b.d1)) + 1 AS INTEGER) AS shared_days "
    "FROM r a JOIN r b ON a.run_id < b.run_id AND a.lo <= b.hi AND b.lo <= a.hi "
    "AND greatest(a.d0, b.d0) <= least(a.d1, b.d1)"
)

VALIDATE_LOAD_REQUESTS_SQL = (
    "WITH q AS (SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(start_date, '%Y-%m-%d') END AS s, "
    "CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d') END AS e, "
    "coalesce(gap_minutes, 5) AS g FROM load_requests), "
    "r AS (SELECT *, CASE WHEN job = 'ingest' AND (input_paths IS NULL OR len(input_paths) = 0) THEN 'no_inputs' "
    "WHEN job = 'ingest' AND coalesce(warehouse_path, '') = '' THEN 'no_warehouse' "
    "WHEN job = 'ingest' AND coalesce(checkpoint_path, '') = '' THEN 'no_checkpoint' "
    "WHEN s IS NULL THEN 'bad_start' WHEN e IS NULL THEN 'bad_end' WHEN e < s THEN 'end_before_start' "
    "WHEN job = 'ingest' AND g < 1 THEN 'bad_gap' END AS reason FROM q) "
    "SELECT request_id, job, reason IS NULL AS valid, reason, "
    "CAST(CASE WHEN job = 'ingest' THEN g END AS INTEGER) AS gap_minutes, "
    "CASE WHEN job = 'ingest' THEN coalesce(repair_partitions, true) END AS repair_partitions, "
    "coalesce(database_name, 'default') AS database_name, coalesce(table_name, 'event_log') AS table_name FROM r"
)

LEDGER_APPEND_SQL = (
    "SELECT run_id, state, ts, start_date, end_date, gap_minutes, inputs, error FROM run_markers UNION ALL "
    "SELECT '20250507-abcdef01', 'started', TIMESTAMPTZ '2025-05-07 00:00:00+00', DATE '2025-04-29', DATE '2025-04-30', "
    "5, ['file:///data/incoming/a.csv'], NULL UNION ALL "
    "SELECT '20250507-abcdef01', 'success', TIMESTAMPTZ '2025-05-07 00:01:00+00', DATE '2025-04-29', DATE '2025-04-30', "
    "5, ['file:///data/incoming/a.csv'], NULL"
)

CSV_HEADER_CHECK_SQL = (
    "WITH h AS (SELECT file_name, line AS raw_header, "
    "regexp_replace(regexp_replace(line, '^\ufeff', ''), '\\r$', '') AS header FROM csv_lines WHERE line_no = 1), "
    "d AS (SELECT c.file_name, count(*) AS n FROM csv_lines c JOIN h USING (file_name) WHERE c.line_no <> 1 "
    "AND c.line <> h.raw_header AND regexp_replace(c.line, '\\r$', '') <> '' GROUP BY 1) "
    "SELECT h.file_name, header, header = 'event_time,event_type,product_id,category_id,category_code,brand,price,"
    "user_id,user_session' AS header_ok, coalesce(n, 0) AS data_lines FROM h LEFT JOIN d USING (file_name)"
)

PARTITIONED_WRITE_SQL = (
    f"{RAW_SESSIONS} SELECT event_date, count(*) AS rows, "
    "count(DISTINCT CAST(user_id AS VARCHAR) || '_' || CAST(start_t AS VARCHAR)) AS sessions FROM s GROUP BY 1"
)

STORED_ROWS_PER_DAY_SQL = "SELECT event_date, count(*) AS rows FROM warehouse_events GROUP BY 1"

PARQUET_SCAN_SQL = (
    "SELECT event_time_utc, event_time_kst, event_type, product_id, category_id, category_code, brand, price, user_id, "
    "source_user_session, session_id, session_start_kst, event_date FROM warehouse_events"
)

REPORT_RANGE_SQL = f"{PARQUET_SCAN_SQL} WHERE {REPORT_RANGE}"

TABLE_SCAN_SQL = f"{PARQUET_SCAN_SQL} WHERE event_date BETWEEN DATE '2025-02-20' AND DATE '2025-02-26'"

REGISTER_EXTERNAL_TABLE_SQL = (
    "SELECT * FROM (VALUES (1, 'event_time_utc', 'timestamp', false), (2, 'event_time_kst', 'timestamp_ntz', false), "
    "(3, 'event_type', 'string', false), (4, 'product_id', 'bigint', false), (5, 'category_id', 'bigint', false), "
    "(6, 'category_code', 'string', false), (7, 'brand', 'string', false), (8, 'price', 'double', false), "
    "(9, 'user_id', 'bigint', false), (10, 'source_user_session', 'string', false), (11, 'session_id', 'string', false), "
    "(12, 'session_start_kst', 'timestamp_ntz', false), (13, 'event_date', 'date', true)) "
    "t(ordinal, column_name, data_type, is_partition) WHERE (SELECT count(*) FROM warehouse_events) >= 0"
)

PARTITION_OVERWRITE_SQL = (
    f"WITH new_rows AS ({SESSIONIZE_SQL} WHERE event_date BETWEEN DATE '2025-02-27' AND DATE '2025-03-03'), "
    "final AS (SELECT event_date, session_id FROM warehouse_events WHERE event_date NOT IN "
    "(SELECT DISTINCT event_date FROM new_rows) UNION ALL SELECT event_date, session_id FROM new_rows) "
    "SELECT event_date, count(*) AS rows, count(DISTINCT session_id) AS sessions FROM final GROUP BY 1"
)

RAW_AND_LATE_SESSIONS = (
    f"WITH {valid_cte('(SELECT * FROM raw_events UNION ALL SELECT * FROM late_events)', 'v')}, {sessions_cte('v', 's')}"
)

RELOAD_LATE_DAYS_SQL = (
    f"{RAW_AND_LATE_SESSIONS}, {valid_cte('late_events', 'lv')} SELECT {CURATED_SELECT} FROM s "
    f"WHERE event_date IN (SELECT DISTINCT {KST_DATE} FROM lv)"
)

BACKFILL_LOOKBACK_SQL = (
    f"WITH {valid_cte('(SELECT * FROM raw_events UNION ALL SELECT * FROM late_events)', 'v0')}, "
    f"v AS (SELECT * FROM v0 WHERE {KST_DATE} BETWEEN DATE '2025-04-20' AND DATE '2025-04-30'), {sessions_cte('v', 's')} "
    f"SELECT {CURATED_SELECT} FROM s WHERE event_date BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'"
)

BACKFILL_SEEDED_SQL = (
    f"WITH {valid_cte('raw_events', 'rv')}, "
    f"new_rows AS (SELECT *, true AS is_new FROM rv WHERE {KST_DATE} BETWEEN DATE '2025-03-02' AND DATE '2025-03-08'), "
    "stored AS (SELECT NULL AS event_time, NULL AS event_type, NULL AS product_id, NULL AS category_id, "
    "NULL AS category_code, NULL AS brand, NULL AS price, user_id, NULL AS user_session, "
    "CAST(epoch(event_time_utc) AS BIGINT) AS t, false AS is_new FROM warehouse_events), "
    "u AS (SELECT * FROM new_rows UNION ALL BY NAME SELECT * FROM stored), "
    f"{sessions_cte('u', 's')} SELECT {CURATED_SELECT} FROM s WHERE is_new"
)

INGEST_EVENTS_SQL = f"{SESSIONIZE_SQL} WHERE event_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'"

RESUME_CRASHED_LOAD_SQL = (
    f"SELECT * FROM ({SESSIONIZE_SQL}) WHERE event_date IN (SELECT day FROM ({CRASHED_RUNS_SQL}))"
)

STREAM_WEEKLY_ACTIVE_USERS_SQL = (
    f"{VALID_DAYS} SELECT {WEEK} AS week_start_kst, count(DISTINCT user_id) AS wau_users FROM d GROUP BY 1"
)

STREAM_DAILY_ACTIVE_USERS_SQL = f"{VALID_DAYS} SELECT event_date, count(DISTINCT user_id) AS dau_users FROM d GROUP BY 1"

STREAM_LATE_RELOAD_TRIGGER_SQL = (
    f"WITH {valid_cte('late_events', 'v')} SELECT {KST_DATE} AS event_date, count(*) AS late_rows, "
    "CAST(0 AS BIGINT) AS triggered_batch FROM v GROUP BY 1"
)


def reference_queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "sessionize": SESSIONIZE_SQL,
        "sessionize_long_gap": SESSIONIZE_LONG_GAP_SQL,
        "load_range": LOAD_RANGE_SQL,
        "previous_event": PREVIOUS_EVENT_SQL,
        "event_gap": EVENT_GAP_SQL,
        "session_boundary": SESSION_BOUNDARY_SQL,
        "session_ordinal": SESSION_ORDINAL_SQL,
        "session_start": SESSION_START_SQL,
        "parse_event_time": PARSE_EVENT_TIME_SQL,
        "event_time_format_audit": EVENT_TIME_FORMAT_AUDIT_SQL,
        "valid_events": VALID_EVENTS_SQL,
        "invalid_event_quarantine": QUARANTINE_SQL,
        "duplicate_rows_report": DUPLICATE_ROWS_SQL,
        "local_time": LOCAL_TIME_SQL,
        "local_date": LOCAL_DATE_SQL,
        "tie_groups": TIE_GROUPS_SQL,
        "hot_users": HOT_USERS_SQL,
        "weekly_events_by_type": WEEKLY_EVENTS_BY_TYPE_SQL,
        "session_summary": SESSION_SUMMARY_SQL,
        "session_id": SESSION_IDS_SQL,
        "curated_projection": SESSIONIZE_SQL,
        "report_range": REPORT_RANGE_SQL,
        "ingest": INGEST_EVENTS_SQL,
        "events_per_session_histogram": EVENTS_PER_SESSION_HISTOGRAM_SQL,
        "session_duration_histogram": SESSION_DURATION_HISTOGRAM_SQL,
        "sessions_crossing_days": SESSIONS_CROSSING_DAYS_SQL,
        "gap_sensitivity": GAP_SENSITIVITY_SQL,
        "daily_active_users": DAILY_ACTIVE_USERS_SQL,
        "session_funnel": SESSION_FUNNEL_SQL,
        "session_conversion_by_category": SESSION_CONVERSION_BY_CATEGORY_SQL,
        "daily_sessions_started": DAILY_SESSIONS_STARTED_SQL,
        "user_activity_summary": USER_ACTIVITY_SUMMARY_SQL,
        "weekly_activity_from_raw": WEEKLY_ACTIVITY_FROM_RAW_SQL,
        "weekly_activity_from_events": WEEKLY_ACTIVITY_FROM_EVENTS_SQL,
        "monthly_active_users": MONTHLY_ACTIVE_USERS_SQL,
        "rolling_7day_active_users": ROLLING_7DAY_ACTIVE_USERS_SQL,
        "weekly_new_users": WEEKLY_NEW_USERS_SQL,
        "weekly_retention": WEEKLY_RETENTION_SQL,
        "weekly_cohort_retention": WEEKLY_COHORT_RETENTION_SQL,
        "weekly_visits_per_user": WEEKLY_VISITS_PER_USER_SQL,
        "sessions_per_user": SESSIONS_PER_USER_SQL,
        "week_start": WEEK_START_SQL,
        "session_id_check": SESSION_ID_CHECK_SQL,
        "session_id_drift": SESSION_ID_DRIFT_SQL,
        "late_events_affected_days": LATE_EVENTS_AFFECTED_DAYS_SQL,
        "session_id_changes": SESSION_ID_CHANGES_SQL,
        "late_reload_closure": LATE_RELOAD_CLOSURE_SQL,
        "backfill_equivalence": BACKFILL_EQUIVALENCE_SQL,
        "run_status": RUN_STATUS_SQL,
        "crashed_runs": CRASHED_RUNS_SQL,
        "recover_crashed_runs": CRASHED_RUNS_SQL,
        "day_last_loaded": DAY_LAST_LOADED_SQL,
        "failed_run_errors": FAILED_RUN_ERRORS_SQL,
        "concurrent_runs": CONCURRENT_RUNS_SQL,
        "validate_load_requests": VALIDATE_LOAD_REQUESTS_SQL,
        "ledger_append": LEDGER_APPEND_SQL,
        "partitioned_write": PARTITIONED_WRITE_SQL,
        "backfill_lookback": BACKFILL_LOOKBACK_SQL,
        "ingest_events": INGEST_EVENTS_SQL,
        "resume_crashed_load": RESUME_CRASHED_LOAD_SQL,
    }
