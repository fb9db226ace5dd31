"""Reference SQL for the jobs, in DuckDB's dialect, used to test them.

Each constant states what one job returns, over the raw tables registered as
views under their own names (``contact_log``, ``contact_reasons``,
``survey_responses``, ``shift_log``, ``team_roster``). The shared common table
expressions restate the typed layer and the star in plain SQL so that every
measure is checked from the raw text up, independently of the Spark code.
"""

from __future__ import annotations


def _seconds(col: str) -> str:
    """``H[H]:MM[:SS]`` text to seconds since midnight."""
    return (
        f"(CAST(split_part({col}, ':', 1) AS BIGINT) * 3600"
        f" + CAST(split_part({col}, ':', 2) AS BIGINT) * 60"
        f" + COALESCE(CAST(NULLIF(split_part({col}, ':', 3), '') AS BIGINT), 0))"
    )


def _day(col: str) -> str:
    """``d/M/yyyy`` text to a date."""
    return (
        f"make_date(CAST(split_part({col}, '/', 3) AS INTEGER),"
        f" CAST(split_part({col}, '/', 2) AS INTEGER),"
        f" CAST(split_part({col}, '/', 1) AS INTEGER))"
    )


def _hms(col: str) -> str:
    """Whole seconds as ``[-]HH:MM:SS`` text, hours at least two digits."""
    a = f"abs({col})"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE"
        f" (CASE WHEN {col} < 0 THEN '-' ELSE '' END)"
        f" || (CASE WHEN {a} // 3600 < 10 THEN '0' ELSE '' END) || CAST({a} // 3600 AS VARCHAR)"
        f" || ':' || lpad(CAST(({a} % 3600) // 60 AS VARCHAR), 2, '0')"
        f" || ':' || lpad(CAST({a} % 60 AS VARCHAR), 2, '0') END"
    )


# Typed layer and star schema over the raw tables.
STAR_CTES = f"""
stg_contacts AS (
  SELECT contact_id, customer_id,
         {_day('contact_date')} AS contact_date,
         {_seconds('queued_at')} AS queued_at_s,
         {_seconds('started_at')} AS started_at_s,
         {_seconds('ended_at')} AS ended_at_s,
         channel, agent_name
  FROM contact_log
),
stg_contacts_d AS (
  SELECT *, started_at_s - queued_at_s AS wait_s, ended_at_s - started_at_s AS handle_s
  FROM stg_contacts
),
stg_surveys AS (
  SELECT contact_id, CAST(round(CAST(csat AS DECIMAL(18, 6)), 1) AS DECIMAL(3, 1)) AS csat
  FROM survey_responses
),
dim_agent AS (
  SELECT CAST(row_number() OVER (ORDER BY agent_name) AS BIGINT) AS agent_key, agent_name
  FROM (SELECT agent_name FROM contact_log WHERE agent_name IS NOT NULL
        UNION SELECT agent_name FROM shift_log WHERE agent_name IS NOT NULL)
),
dim_reason AS (
  SELECT CAST(row_number() OVER (ORDER BY service NULLS LAST, reason NULLS LAST) AS BIGINT) AS reason_key,
         service, reason
  FROM (SELECT DISTINCT service, reason FROM contact_reasons)
),
fact_contact AS (
  SELECT c.contact_id, c.customer_id, c.contact_date, c.queued_at_s, c.started_at_s, c.ended_at_s,
         c.channel, a.agent_key, r.reason_key, s.csat, c.wait_s, c.handle_s
  FROM stg_contacts_d c
  LEFT JOIN stg_surveys s ON s.contact_id = c.contact_id
  LEFT JOIN contact_reasons cr ON cr.contact_id = c.contact_id
  LEFT JOIN dim_agent a ON a.agent_name = c.agent_name
  LEFT JOIN dim_reason r ON r.service = cr.service AND r.reason = cr.reason
)
"""


def _with_star(body: str) -> str:
    return f"WITH {STAR_CTES.strip()}\n{body.strip()}\n"


TABLE_ROW_COUNTS_SQL = """
SELECT 'contact_log' AS table_name, count(*) AS n FROM contact_log
UNION ALL SELECT 'contact_reasons', count(*) FROM contact_reasons
UNION ALL SELECT 'survey_responses', count(*) FROM survey_responses
UNION ALL SELECT 'shift_log', count(*) FROM shift_log
"""

CHANNEL_FREQUENCY_SQL = """
SELECT channel, count(*) AS n FROM contact_log GROUP BY channel ORDER BY n DESC
"""

CSAT_DISTRIBUTION_SQL = """
SELECT csat, count(*) AS n FROM survey_responses GROUP BY csat ORDER BY csat NULLS LAST
"""

REASON_FREQUENCY_SQL = """
SELECT reason, count(*) AS n FROM contact_reasons GROUP BY reason ORDER BY n DESC
"""

QUEUE_TIME_LENGTH_PROFILE_SQL = """
SELECT CAST(length(queued_at) AS INTEGER) AS text_length, count(*) AS n, min(queued_at) AS example
FROM contact_log GROUP BY length(queued_at) ORDER BY text_length
"""

MALFORMED_CLOCK_VALUES_SQL = """
SELECT clock_in, count(*) AS n FROM shift_log
WHERE clock_in IS NOT NULL AND strpos(clock_in, ':') = 0
GROUP BY clock_in
"""

CSAT_RESPONSE_PROFILE_SQL = """
SELECT count(*) AS n,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE csat IS NULL) AS DOUBLE) / count(*) END AS non_response_rate,
       CAST(min(CAST(csat AS DECIMAL(18, 6))) AS DOUBLE) AS min_score,
       CAST(max(CAST(csat AS DECIMAL(18, 6))) AS DOUBLE) AS max_score,
       count(*) FILTER (WHERE CAST(csat AS DECIMAL(18, 6)) < 1.0 OR CAST(csat AS DECIMAL(18, 6)) > 5.0)
         AS n_out_of_range
FROM survey_responses
"""

DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id FROM contact_log WHERE customer_id IS NOT NULL
"""

STAGE_CONTACTS_SQL = _with_star("""
SELECT contact_id, customer_id, contact_date, queued_at_s, started_at_s, ended_at_s,
       channel, agent_name, wait_s, handle_s
FROM stg_contacts_d
""")

STAGE_SURVEYS_SQL = _with_star("SELECT contact_id, csat FROM stg_surveys")

STAGE_REASONS_SQL = "SELECT contact_id, service, reason FROM contact_reasons"

DIM_AGENT_SQL = _with_star("SELECT agent_key, agent_name FROM dim_agent")

DIM_REASON_SQL = _with_star("SELECT reason_key, service, reason FROM dim_reason")

REASON_KEY_LOOKUP_SQL = _with_star("SELECT service, reason, reason_key FROM dim_reason")

DIM_CALENDAR_SQL = _with_star("""
SELECT cal_date,
       CAST(year(cal_date) AS INTEGER) AS year,
       CAST(month(cal_date) AS INTEGER) AS month,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(cal_date)] AS month_name,
       CAST(quarter(cal_date) AS INTEGER) AS quarter,
       CAST(dayofweek(cal_date) AS INTEGER) AS dow
FROM (SELECT DISTINCT contact_date AS cal_date FROM stg_contacts WHERE contact_date IS NOT NULL)
""")

FACT_CONTACT_SQL = _with_star("SELECT * FROM fact_contact")

FACT_FILL_CHECK_SQL = _with_star("""
SELECT count(*) AS n, count(agent_key) AS n_agent, count(reason_key) AS n_reason, count(csat) AS n_csat
FROM fact_contact
""")

FACT_CARDINALITY_CHECK_SQL = _with_star("""
SELECT (SELECT count(*) FROM contact_log) AS source_rows, (SELECT count(*) FROM fact_contact) AS fact_rows
""")

INCOMING_CONTACTS_SQL = _with_star("SELECT channel, count(*) AS value FROM fact_contact GROUP BY channel")

FINISHED_CONTACTS_SQL = _with_star(
    "SELECT channel, count(DISTINCT contact_id) AS value FROM fact_contact GROUP BY channel"
)

TEAM_CSAT_SQL = _with_star(
    "SELECT channel, CAST(sum(csat) AS DOUBLE) / count(csat) AS value FROM fact_contact GROUP BY channel"
)

AVG_HANDLE_TIME_SQL = _with_star(f"""
SELECT channel, {_hms('m')} AS value
FROM (SELECT channel, CAST(floor(avg(handle_s)) AS BIGINT) AS m FROM fact_contact GROUP BY channel)
""")

AVG_WAIT_TIME_SQL = _with_star(f"""
SELECT channel, {_hms('m')} AS value
FROM (SELECT channel, CAST(floor(avg(wait_s)) AS BIGINT) AS m FROM fact_contact GROUP BY channel)
""")

AGENT_SHARE_LABEL_SQL = _with_star("""
SELECT agent_name,
       CAST(n AS VARCHAR) || ' (' || CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || '%)' AS label
FROM (
  SELECT a.agent_name, g.n, (2000 * g.n + tot.total) // (2 * tot.total) AS t
  FROM (SELECT agent_key, count(*) AS n FROM fact_contact GROUP BY agent_key) g
  CROSS JOIN (SELECT count(*) AS total FROM fact_contact) tot
  LEFT JOIN dim_agent a ON a.agent_key = g.agent_key
)
""")

AGENT_DAILY_CONTACTS_SQL = _with_star("""
SELECT a.agent_name, avg(d.k) AS value
FROM (SELECT agent_key, contact_date, count(DISTINCT contact_id) AS k
      FROM fact_contact GROUP BY agent_key, contact_date) d
LEFT JOIN dim_agent a ON a.agent_key = d.agent_key
GROUP BY a.agent_name
""")

TOP_AGENT_REASONS_SQL = _with_star("""
SELECT a.agent_name, r.service, r.reason, count(*) AS contacts,
       round(avg(f.handle_s) / 60.0, 2) AS avg_handle_min
FROM fact_contact f
JOIN dim_agent a ON a.agent_key = f.agent_key
JOIN dim_reason r ON r.reason_key = f.reason_key
GROUP BY a.agent_name, r.service, r.reason
ORDER BY contacts DESC, a.agent_name, r.service, r.reason
LIMIT 10
""")


def _shift_seconds(col: str) -> str:
    """A shift log time text as seconds; the time clock's hyphen is missing."""
    return f"CASE WHEN {col} = '-' THEN NULL ELSE {_seconds(col)} END"


# Shift side of the star: typed shift log, roster-enriched agents, shift fact
# and a per-row flag for breaking any adherence rule.
SHIFT_CTES = f"""
stg_shift_log AS (
  SELECT agent_name, {_day('log_date')} AS shift_date,
         {_shift_seconds('clock_in')} AS clock_in_s, {_shift_seconds('clock_out')} AS clock_out_s,
         {_shift_seconds('break_10')} AS break_10_s, {_shift_seconds('break_20')} AS break_20_s,
         {_shift_seconds('personal')} AS personal_s, {_shift_seconds('meeting')} AS meeting_s,
         {_shift_seconds('tech_failure')} AS tech_failure_s
  FROM shift_log
),
dim_agent_roster AS (
  SELECT a.agent_key, a.agent_name, t.agent_channel, {_seconds('t.scheduled_in')} AS scheduled_in_s
  FROM dim_agent a LEFT JOIN team_roster t ON t.agent_name = a.agent_name
),
fact_shift AS (
  SELECT a.agent_key, s.* EXCLUDE (agent_name)
  FROM stg_shift_log s JOIN dim_agent a ON a.agent_name = s.agent_name
),
shift_flags AS (
  SELECT f.*, r.agent_name, r.agent_channel,
         COALESCE(f.clock_out_s, 0) - COALESCE(f.clock_in_s, 0) AS worked_s,
         (COALESCE(f.clock_in_s > r.scheduled_in_s + 300, FALSE)
          OR COALESCE(f.personal_s > 0, FALSE) OR COALESCE(f.tech_failure_s > 0, FALSE)
          OR COALESCE(f.meeting_s > 900, FALSE)
          OR COALESCE(f.break_10_s > 1200, FALSE) OR COALESCE(f.break_20_s > 1200, FALSE)) AS broken
  FROM fact_shift f JOIN dim_agent_roster r ON r.agent_key = f.agent_key
)
"""


def _with_shifts(body: str) -> str:
    return f"WITH {STAR_CTES.strip()},\n{SHIFT_CTES.strip()}\n{body.strip()}\n"


def _hours(col: str) -> str:
    return f"SELECT agent_name, sum({col}) / 3600.0 AS value FROM shift_flags GROUP BY agent_name"


def _share(col: str) -> str:
    return (
        f"SELECT agent_name, CASE WHEN count({col}) = 0 THEN NULL"
        f" WHEN COALESCE(sum(worked_s), 0) = 0 THEN 0.0"
        f" ELSE CAST(sum({col}) AS DOUBLE) / sum(worked_s) END AS value"
        f" FROM shift_flags GROUP BY agent_name"
    )


def _channel_adherence(channel: str) -> str:
    return (
        "SELECT CASE WHEN count(*) = 0 THEN NULL"
        " ELSE CAST(count(*) - count(*) FILTER (WHERE broken) AS DOUBLE) / count(*) END AS value"
        f" FROM shift_flags WHERE lower(agent_channel) = '{channel}'"
    )


STAGE_SHIFT_LOG_SQL = _with_shifts("SELECT * FROM stg_shift_log")

DIM_AGENT_ROSTER_SQL = _with_shifts("SELECT * FROM dim_agent_roster")

NON_ADHERENT_SHIFTS_SQL = _with_shifts(
    "SELECT agent_name, count(*) FILTER (WHERE broken) AS value FROM shift_flags GROUP BY agent_name"
)

ADHERENCE_RATE_SQL = _with_shifts(
    "SELECT agent_name, CAST(count(*) - count(*) FILTER (WHERE broken) AS DOUBLE) / count(*) AS value"
    " FROM shift_flags GROUP BY agent_name"
)

TECH_FAILURE_HOURS_SQL = _with_shifts(_hours("tech_failure_s"))
PERSONAL_HOURS_SQL = _with_shifts(_hours("personal_s"))
MEETING_HOURS_SQL = _with_shifts(_hours("meeting_s"))
SHIFT_HOURS_SQL = _with_shifts(_hours("worked_s"))
TECH_FAILURE_SHARE_SQL = _with_shifts(_share("tech_failure_s"))
PERSONAL_TIME_SHARE_SQL = _with_shifts(_share("personal_s"))
MEETING_SHARE_SQL = _with_shifts(_share("meeting_s"))
CHAT_ADHERENCE_SQL = _with_shifts(_channel_adherence("chat"))
EMAIL_ADHERENCE_SQL = _with_shifts(_channel_adherence("email"))
WHATSAPP_ADHERENCE_SQL = _with_shifts(_channel_adherence("whatsapp"))


REPEAT_CONTACT_RATE_SQL = _with_star("""
SELECT channel, count(*) AS contacts, count(*) FILTER (WHERE rep) AS repeats,
       CAST(count(*) FILTER (WHERE rep) AS DOUBLE) / count(*) AS rate
FROM (
  SELECT c.channel, EXISTS (
           SELECT 1 FROM one_per_id o
           WHERE o.customer_id = c.customer_id AND o.contact_id <> c.contact_id
             AND ((o.contact_date < c.contact_date AND o.contact_date >= c.contact_date - 7)
                  OR (o.contact_date = c.contact_date AND o.contact_id < c.contact_id))) AS rep
  FROM one_per_id c
)
GROUP BY channel
""").replace("WITH ", """WITH one_per_id AS (
  SELECT contact_id, min(customer_id) AS customer_id, min(contact_date) AS contact_date, min(channel) AS channel
  FROM (SELECT contact_id, customer_id, {day} AS contact_date, channel FROM contact_log
        WHERE customer_id IS NOT NULL AND contact_date IS NOT NULL)
  GROUP BY contact_id
), """.format(day=_day("contact_date")), 1)

AGENT_PEAK_CONCURRENCY_SQL = f"""
WITH kept AS (
  SELECT agent_name, {_day('contact_date')} AS work_date, {_seconds('started_at')} AS s,
         max({_seconds('ended_at')}) AS e
  FROM contact_log
  WHERE agent_name IS NOT NULL AND contact_date IS NOT NULL AND started_at IS NOT NULL
    AND ended_at IS NOT NULL AND {_seconds('ended_at')} >= {_seconds('started_at')}
  GROUP BY contact_id, agent_name, {_day('contact_date')}, {_seconds('started_at')}
),
open_at AS (
  SELECT a.agent_name, a.work_date, a.t,
         count(*) FILTER (WHERE (b.s <= a.t AND a.t < b.e) OR (b.s = b.e AND b.s = a.t)) AS n_open
  FROM (SELECT DISTINCT agent_name, work_date, s AS t FROM kept) a
  JOIN kept b ON b.agent_name = a.agent_name AND b.work_date = a.work_date
  GROUP BY a.agent_name, a.work_date, a.t
)
SELECT k.agent_name, k.work_date, k.contacts, p.peak
FROM (SELECT agent_name, work_date, count(*) AS contacts FROM kept GROUP BY ALL) k
JOIN (SELECT agent_name, work_date, max(n_open) AS peak FROM open_at GROUP BY ALL) p
  USING (agent_name, work_date)
"""

CUSTOMER_CONTACT_PROFILE_SQL = f"""
WITH per_day AS (
  SELECT customer_id, {_day('contact_date')} AS d, count(*) AS n
  FROM contact_log WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, sum(n) AS contacts, count(d) AS days, min(d) AS first_day, max(d) AS last_day,
       COALESCE(max(n) FILTER (WHERE d IS NOT NULL), 0) AS peak_day_contacts
FROM per_day GROUP BY customer_id
"""

HOURLY_ARRIVAL_PROFILE_SQL = f"""
SELECT CAST(dayofweek({_day('contact_date')}) AS INTEGER) AS weekday,
       CAST({_seconds('queued_at')} // 3600 AS INTEGER) AS hour,
       channel, count(*) AS arrivals,
       avg({_seconds('started_at')} - {_seconds('queued_at')}) AS avg_wait_s
FROM contact_log
WHERE contact_date IS NOT NULL AND queued_at IS NOT NULL
GROUP BY ALL
"""

AGENT_CHANNEL_RANK_SQL = f"""
SELECT month, channel, agent_name, contacts,
       CAST(dense_rank() OVER (PARTITION BY month, channel ORDER BY contacts DESC) AS INTEGER) AS rank,
       CAST(contacts AS DOUBLE) / sum(contacts) OVER (PARTITION BY month, channel) AS share
FROM (
  SELECT CAST(date_trunc('month', {_day('contact_date')}) AS DATE) AS month, channel, agent_name, count(*) AS contacts
  FROM contact_log WHERE agent_name IS NOT NULL AND contact_date IS NOT NULL
  GROUP BY ALL
)
"""

MONTHLY_KPI_ROLLUP_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('month', {_day('contact_date')}) AS DATE) AS month, channel,
         {_seconds('ended_at')} - {_seconds('started_at')} AS handle_s
  FROM contact_log WHERE contact_date IS NOT NULL
)
SELECT 'channel' AS level, month, channel, count(*) AS contacts, avg(handle_s) AS avg_handle_s
FROM c GROUP BY month, channel
UNION ALL
SELECT 'month', month, NULL, count(*), avg(handle_s) FROM c GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(handle_s) FROM c
"""


CHANNEL_PERIOD_COMPARISON_SQL = _with_star("""
, m AS (SELECT channel, CAST(date_trunc('month', contact_date) AS DATE) AS month, count(*) AS incoming
        FROM fact_contact WHERE contact_date IS NOT NULL GROUP BY ALL)
SELECT m.channel, m.month, m.incoming, p.incoming AS previous_month, y.incoming AS last_year,
       count(*) AS year_to_date, avg(f.handle_s) AS handle_ytd_s, avg(f.csat) AS csat_ytd
FROM m LEFT JOIN m p ON p.channel IS NOT DISTINCT FROM m.channel AND p.month = m.month - INTERVAL 1 MONTH
       LEFT JOIN m y ON y.channel IS NOT DISTINCT FROM m.channel AND y.month = m.month - INTERVAL 1 YEAR
       JOIN fact_contact f ON f.channel IS NOT DISTINCT FROM m.channel AND f.contact_date >= date_trunc('year', m.month)
                          AND f.contact_date < m.month + INTERVAL 1 MONTH
GROUP BY ALL
""")

FILTERED_DASHBOARD_SQL = _with_shifts(f"""
, c AS (SELECT f.*, a.agent_name FROM fact_contact f JOIN dim_reason r ON r.reason_key = f.reason_key AND r.service = 'Plumbing'
        LEFT JOIN dim_agent a ON a.agent_key = f.agent_key
        WHERE contact_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'),
tabbed AS (SELECT 'overview' AS tab, * FROM c UNION ALL SELECT lower(channel), * FROM c WHERE lower(channel) IN ('chat', 'email', 'whatsapp')),
n AS (SELECT tab, agent_name, count(*) AS n, count(DISTINCT contact_id) AS finished, CAST(floor(avg(handle_s)) AS BIGINT) AS handle,
             CAST(floor(avg(wait_s)) AS BIGINT) AS wait, avg(csat) AS csat,
             CAST((2000 * count(*) + sum(count(*)) OVER t) // (2 * sum(count(*)) OVER t) AS BIGINT) AS tenths
      FROM tabbed GROUP BY tab, agent_name WINDOW t AS (PARTITION BY tab)),
s AS (SELECT * FROM shift_flags WHERE shift_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
      AND shift_date IN (SELECT contact_date FROM fact_contact))
SELECT tab, agent_name, n AS incoming_contacts, finished AS finished_contacts, {_hms('handle')} AS avg_handle_time, {_hms('wait')} AS avg_wait_time,
       csat AS agent_csat, n || ' (' || tenths // 10 || '.' || tenths % 10 || '%)' AS share_label,
       NULL AS adherence_rate, NULL AS non_adherent_shifts, NULL AS team_adherence
FROM n WHERE agent_name IS NOT NULL
UNION ALL
SELECT 'adherence', agent_name, NULL, NULL, NULL, NULL, NULL, NULL, avg(CAST(NOT broken AS INTEGER)), count(*) FILTER (WHERE broken),
       (SELECT avg(CAST(NOT broken AS INTEGER)) FROM s)
FROM s GROUP BY agent_name
""")


SERVICE_TIME_LENGTH_PROFILE_SQL = """
SELECT CAST(length(started_at) AS INTEGER) AS start_length, CAST(length(ended_at) AS INTEGER) AS end_length,
       count(*) AS n, min(ended_at) AS example
FROM contact_log GROUP BY ALL
"""

DATE_LENGTH_PROFILE_SQL = """
SELECT CAST(length(contact_date) AS INTEGER) AS text_length, count(*) AS n, min(contact_date) AS example FROM contact_log GROUP BY ALL
"""

END_BEFORE_START_SQL = """
SELECT contact_id, started_at, ended_at FROM contact_log WHERE ended_at < started_at ORDER BY ALL LIMIT 5
"""

START_BEFORE_QUEUE_SQL = """
SELECT contact_id, queued_at, started_at FROM contact_log WHERE started_at < queued_at ORDER BY ALL LIMIT 5
"""

PREVIEW_CONTACTS_SQL = _with_star("SELECT * FROM stg_contacts_d ORDER BY ALL NULLS LAST LIMIT 5")

PREVIEW_SURVEYS_SQL = _with_star("SELECT * FROM stg_surveys ORDER BY ALL NULLS LAST LIMIT 5")

PREVIEW_REASONS_SQL = "SELECT contact_id, service, reason FROM contact_reasons ORDER BY ALL NULLS LAST LIMIT 5"

STAGING_PREVIEW_SQL = _with_star("""
(SELECT 'stage_surveys' AS table_name, contact_id, csat, NULL AS service, NULL AS reason FROM stg_surveys ORDER BY ALL NULLS LAST LIMIT 5)
UNION ALL (SELECT 'stage_reasons', contact_id, NULL, service, reason FROM contact_reasons ORDER BY ALL NULLS LAST LIMIT 5)
""")

CLUSTERED_FACT_WRITE_SQL = _with_star("""
SELECT * FROM fact_contact WHERE contact_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
""")

REASON_SHARE_LABEL_SQL = _with_star("""
SELECT service, reason, n || ' (' || tenths // 10 || '.' || tenths % 10 || '%)' AS label
FROM (SELECT reason_key, count(*) AS n, CAST((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS BIGINT) AS tenths
      FROM fact_contact GROUP BY reason_key)
LEFT JOIN dim_reason USING (reason_key)
""")

CHANNEL_MONTH_KPIS_SQL = _with_star("""
SELECT channel, CAST(date_trunc('month', contact_date) AS DATE) AS month, count(*) AS incoming, count(DISTINCT contact_id) AS finished,
       avg(handle_s) AS avg_handle_s, avg(wait_s) AS avg_wait_s, avg(csat) AS csat, count(csat) / count(*) AS response_rate
FROM fact_contact WHERE contact_date IS NOT NULL GROUP BY ALL
""")

AGENT_MONTH_SCORECARD_SQL = _with_shifts("""
, c AS (SELECT agent_key, date_trunc('month', contact_date) AS month, count(*) AS contacts, avg(handle_s) AS avg_handle_s, avg(csat) AS csat
        FROM fact_contact WHERE contact_date IS NOT NULL AND agent_key IS NOT NULL GROUP BY ALL),
s AS (SELECT agent_key, date_trunc('month', shift_date) AS month, count(*) AS shifts, avg(CAST(NOT broken AS INTEGER)) AS adherence_rate
      FROM shift_flags WHERE shift_date IS NOT NULL GROUP BY ALL)
SELECT agent_name, CAST(month AS DATE) AS month, coalesce(contacts, 0) AS contacts, avg_handle_s, csat, coalesce(shifts, 0) AS shifts, adherence_rate
FROM c FULL JOIN s USING (agent_key, month) JOIN dim_agent USING (agent_key)
""")

WEEKLY_ADHERENCE_TREND_SQL = _with_shifts("""
SELECT CAST(date_trunc('week', shift_date) AS DATE) AS week, agent_channel, count(*) AS shifts, count(*) FILTER (WHERE broken) AS failed,
       count(*) FILTER (WHERE NOT broken) / count(*) AS rate
FROM shift_flags WHERE shift_date IS NOT NULL GROUP BY ALL
""")


def reference_sql() -> dict[str, str]:
    """Job name to the SQL that states its result."""
    return {
        "table_row_counts": TABLE_ROW_COUNTS_SQL,
        "channel_frequency": CHANNEL_FREQUENCY_SQL,
        "csat_distribution": CSAT_DISTRIBUTION_SQL,
        "reason_frequency": REASON_FREQUENCY_SQL,
        "queue_time_length_profile": QUEUE_TIME_LENGTH_PROFILE_SQL,
        "malformed_clock_values": MALFORMED_CLOCK_VALUES_SQL,
        "csat_response_profile": CSAT_RESPONSE_PROFILE_SQL,
        "dim_customer": DIM_CUSTOMER_SQL,
        "stage_contacts": STAGE_CONTACTS_SQL,
        "stage_surveys": STAGE_SURVEYS_SQL,
        "stage_reasons": STAGE_REASONS_SQL,
        "dim_agent": DIM_AGENT_SQL,
        "dim_reason": DIM_REASON_SQL,
        "reason_key_lookup": REASON_KEY_LOOKUP_SQL,
        "dim_calendar": DIM_CALENDAR_SQL,
        "fact_contact": FACT_CONTACT_SQL,
        "fact_fill_check": FACT_FILL_CHECK_SQL,
        "fact_cardinality_check": FACT_CARDINALITY_CHECK_SQL,
        "incoming_contacts": INCOMING_CONTACTS_SQL,
        "finished_contacts": FINISHED_CONTACTS_SQL,
        "team_csat": TEAM_CSAT_SQL,
        "avg_handle_time": AVG_HANDLE_TIME_SQL,
        "avg_wait_time": AVG_WAIT_TIME_SQL,
        "agent_share_label": AGENT_SHARE_LABEL_SQL,
        "agent_daily_contacts": AGENT_DAILY_CONTACTS_SQL,
        "top_agent_reasons": TOP_AGENT_REASONS_SQL,
        "stage_shift_log": STAGE_SHIFT_LOG_SQL,
        "dim_agent_roster": DIM_AGENT_ROSTER_SQL,
        "non_adherent_shifts": NON_ADHERENT_SHIFTS_SQL,
        "adherence_rate": ADHERENCE_RATE_SQL,
        "tech_failure_hours": TECH_FAILURE_HOURS_SQL,
        "personal_hours": PERSONAL_HOURS_SQL,
        "meeting_hours": MEETING_HOURS_SQL,
        "shift_hours": SHIFT_HOURS_SQL,
        "tech_failure_share": TECH_FAILURE_SHARE_SQL,
        "personal_time_share": PERSONAL_TIME_SHARE_SQL,
        "meeting_share": MEETING_SHARE_SQL,
        "chat_adherence": CHAT_ADHERENCE_SQL,
        "email_adherence": EMAIL_ADHERENCE_SQL,
        "whatsapp_adherence": WHATSAPP_ADHERENCE_SQL,
        "repeat_contact_rate": REPEAT_CONTACT_RATE_SQL,
        "agent_peak_concurrency": AGENT_PEAK_CONCURRENCY_SQL,
        "customer_contact_profile": CUSTOMER_CONTACT_PROFILE_SQL,
        "hourly_arrival_profile": HOURLY_ARRIVAL_PROFILE_SQL,
        "agent_channel_rank": AGENT_CHANNEL_RANK_SQL,
        "monthly_kpi_rollup": MONTHLY_KPI_ROLLUP_SQL,
        "service_time_length_profile": SERVICE_TIME_LENGTH_PROFILE_SQL,
        "date_length_profile": DATE_LENGTH_PROFILE_SQL,
        "end_before_start": END_BEFORE_START_SQL,
        "start_before_queue": START_BEFORE_QUEUE_SQL,
        "preview_table": PREVIEW_CONTACTS_SQL,
        "preview_surveys": PREVIEW_SURVEYS_SQL,
        "preview_reasons": PREVIEW_REASONS_SQL,
        "staging_preview": STAGING_PREVIEW_SQL,
        "clustered_fact_write": CLUSTERED_FACT_WRITE_SQL,
        "reason_share_label": REASON_SHARE_LABEL_SQL,
        "channel_month_kpis": CHANNEL_MONTH_KPIS_SQL,
        "agent_month_scorecard": AGENT_MONTH_SCORECARD_SQL,
        "weekly_adherence_trend": WEEKLY_ADHERENCE_TREND_SQL,
        "channel_period_comparison": CHANNEL_PERIOD_COMPARISON_SQL,
        "filtered_dashboard": FILTERED_DASHBOARD_SQL,
    }
