"""Reference SQL for the staffing jobs, in DuckDB's dialect, used to test them.

Where the jobs sweep over starts and ends of spans, these statements join merged spans
with each other or with the hours of a day.
"""

from __future__ import annotations

from deskpulse.plans.reference_sql import STAR_CTES, _day, _seconds, _shift_seconds

NEWEST_CONTACTS = f"""
newest AS (
  SELECT contact_id, customer_id, {_day('contact_date')} AS work_date, channel, {_seconds('queued_at')} AS queued_at_s,
         {_seconds('started_at')} AS started_at_s, {_seconds('ended_at')} AS ended_at_s
  FROM contact_log
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY {_seconds('ended_at')} DESC NULLS LAST,
    customer_id DESC NULLS LAST, contact_date DESC NULLS LAST, queued_at DESC NULLS LAST, started_at DESC NULLS LAST,
    ended_at DESC NULLS LAST, channel DESC NULLS LAST, agent_name DESC NULLS LAST) = 1
)"""


def _channel(col: str) -> str:
    """Text of one of the three channels however it is spelt; other text as it is."""
    letters = rf"lower(regexp_replace({col}, '[\s-]', '', 'g'))"
    return f"CASE {letters} WHEN 'whatsapp' THEN 'Whatsapp' WHEN 'chat' THEN 'Chat' WHEN 'email' THEN 'Email' ELSE {col} END"


def _merged(name: str, spans: str) -> str:
    """Table of the spans (agent_name, work_date, s, e) of each agent's day, those that meet joined into one."""
    return f"""
{name} AS (
  SELECT agent_name, work_date, min(s) AS s, max(e) AS e
  FROM (SELECT *, sum(fresh) OVER (PARTITION BY agent_name, work_date ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run
        FROM (SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY agent_name, work_date ORDER BY s, e
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh
              FROM (SELECT DISTINCT * FROM ({spans})) WHERE s < e AND agent_name IS NOT NULL AND work_date IS NOT NULL))
  GROUP BY agent_name, work_date, run
)"""


CLOCKED = _merged("clocked", f"""SELECT agent_name, {_day('log_date')} AS work_date, {_shift_seconds('clock_in')} AS s,
                                        {_shift_seconds('clock_out')} AS e FROM shift_log""")
BUSY = _merged("busy", f"""SELECT agent_name, {_day('contact_date')} AS work_date, {_seconds('started_at')} AS s,
                                  {_seconds('ended_at')} AS e FROM contact_log""")

AGENT_UTILISATION_SQL = f"""
WITH {CLOCKED}, {BUSY},
days AS (SELECT agent_name, work_date, CAST(sum(e - s) AS BIGINT) AS clocked_s FROM clocked GROUP BY ALL),
shared AS (SELECT agent_name, work_date, CAST(sum(least(c.e, b.e) - greatest(c.s, b.s)) AS BIGINT) AS handling_s
           FROM clocked c JOIN busy b USING (agent_name, work_date) WHERE least(c.e, b.e) > greatest(c.s, b.s) GROUP BY ALL)
SELECT agent_name, work_date, clocked_s, coalesce(handling_s, 0) AS handling_s, coalesce(handling_s, 0) / clocked_s AS utilisation
FROM days LEFT JOIN shared USING (agent_name, work_date)
"""

STAFFING_BALANCE_SQL = f"""
WITH {NEWEST_CONTACTS}, {CLOCKED},
hours AS (SELECT CAST(range AS INTEGER) AS hour, range * 3600 AS s, range * 3600 + 3600 AS e FROM range(24)),
pieces AS (
  SELECT work_date, queued_at_s // 3600 AS hour, {_channel('channel')} AS channel, 1 AS arrivals, 0 AS handling_s, 0 AS staffed_s
  FROM newest WHERE queued_at_s IS NOT NULL
  UNION ALL
  SELECT work_date, hour, {_channel('channel')}, 0, least(ended_at_s, e) - greatest(started_at_s, s), 0
  FROM newest JOIN hours ON started_at_s < e AND ended_at_s > s AND started_at_s < ended_at_s
  UNION ALL
  SELECT c.work_date, h.hour, {_channel('t.agent_channel')}, 0, 0, least(c.e, h.e) - greatest(c.s, h.s)
  FROM clocked c JOIN hours h ON c.s < h.e AND c.e > h.s LEFT JOIN team_roster t USING (agent_name)
)
SELECT work_date, CAST(hour AS INTEGER) AS hour, channel, CAST(sum(arrivals) AS BIGINT) AS arrivals, CAST(sum(handling_s) AS BIGINT) AS handling_s,
       CAST(sum(staffed_s) AS BIGINT) AS staffed_s, CASE WHEN sum(staffed_s) > 0 THEN sum(handling_s) / sum(staffed_s) END AS load
FROM pieces WHERE work_date IS NOT NULL GROUP BY work_date, hour, channel
"""

AGENT_ABSENCE_SQL = f"""
WITH logged AS (SELECT DISTINCT agent_name, {_day('log_date')} AS day FROM shift_log
                WHERE agent_name IS NOT NULL AND log_date IS NOT NULL AND dayofweek({_day('log_date')}) > 0),
span AS (SELECT agent_name, min(day) AS first_day, max(day) AS last_day FROM logged GROUP BY agent_name),
due AS (SELECT agent_name, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
days AS (SELECT d.agent_name, d.day, l.day IS NULL AS absent
         FROM due d LEFT JOIN logged l ON l.agent_name = d.agent_name AND l.day = d.day WHERE dayofweek(d.day) > 0),
runs AS (SELECT agent_name, run, count(*) FILTER (WHERE absent) AS n
         FROM (SELECT *, count(*) FILTER (WHERE NOT absent) OVER (PARTITION BY agent_name ORDER BY day) AS run FROM days)
         GROUP BY agent_name, run),
longest AS (SELECT agent_name, max(n) AS longest_absence FROM runs GROUP BY agent_name)
SELECT agent_name, first_day, last_day, count(*) AS expected_days, count(*) FILTER (WHERE absent) AS absent_days,
       count(*) FILTER (WHERE absent) / count(*) AS absence_rate, longest_absence
FROM days JOIN span USING (agent_name) JOIN longest USING (agent_name) GROUP BY agent_name, first_day, last_day, longest_absence
"""

LATE_START_MINUTES_SQL = f"""
SELECT agent_name, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS shifts, count(*) FILTER (WHERE late = 0) AS on_time,
       count(*) FILTER (WHERE late > 0 AND late <= 5) AS in_grace, count(*) FILTER (WHERE late > 5) AS late,
       avg(late) AS mean_min, median(late) AS median_min, max(late) AS max_min
FROM (SELECT agent_name, {_day('log_date')} AS day, greatest(0, {_shift_seconds('clock_in')} - {_seconds('scheduled_in')}) / 60 AS late
      FROM shift_log JOIN team_roster USING (agent_name)
      WHERE log_date IS NOT NULL AND {_shift_seconds('clock_in')} IS NOT NULL AND scheduled_in IS NOT NULL)
GROUP BY agent_name, week
"""


SERVICE_LEVEL_BY_MONTH_SQL = f"""
WITH {NEWEST_CONTACTS},
waits AS (SELECT {_channel('channel')} AS channel, CAST(date_trunc('month', work_date) AS DATE) AS month, started_at_s - queued_at_s AS wait_s
          FROM newest WHERE work_date IS NOT NULL)
SELECT channel, month, count(*) AS contacts, count(*) FILTER (WHERE wait_s >= 0) AS measured,
       count(*) FILTER (WHERE wait_s BETWEEN 0 AND 300) AS within_target,
       count(*) FILTER (WHERE wait_s BETWEEN 0 AND 300) / nullif(count(*) FILTER (WHERE wait_s >= 0), 0) AS service_level
FROM waits GROUP BY channel, month
"""

SURVEY_RESPONSE_BY_AGENT_SQL = f"""
WITH handled AS (SELECT DISTINCT agent_name, {_channel('channel')} AS channel, contact_id FROM contact_log),
asked AS (SELECT contact_id, count(csat) > 0 AS answered FROM survey_responses GROUP BY contact_id)
SELECT agent_name, channel, count(*) AS contacts, count(answered) AS surveyed, count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE answered) / count(*) AS response_rate,
       count(*) FILTER (WHERE NOT answered) / nullif(count(answered), 0) AS non_response_share
FROM handled LEFT JOIN asked USING (contact_id) GROUP BY agent_name, channel
"""


STAFFING_REQUIREMENT_SQL = f"""
WITH {NEWEST_CONTACTS},
taken AS (SELECT *, dayofweek(work_date) AS weekday, {_channel('channel')} AS tidy FROM newest WHERE work_date IS NOT NULL AND queued_at_s IS NOT NULL),
days AS (SELECT dayofweek(day) AS weekday, count(*) AS n
         FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS day FROM taken) GROUP BY ALL),
slots AS (SELECT weekday, queued_at_s // 3600 AS hour, tidy AS channel, count(*) / any_value(n) AS arrivals,
                 avg(ended_at_s - started_at_s) FILTER (WHERE ended_at_s > started_at_s) AS handle_s
          FROM taken JOIN days USING (weekday) GROUP BY ALL),
loads AS (SELECT *, arrivals * handle_s / 3600 AS load FROM slots),
terms AS (SELECT *, exp(k * ln(load) - lgamma(k + 1) - load) AS p
          FROM (SELECT *, unnest(range(CAST(floor(load) AS BIGINT) + 60)) AS k FROM loads WHERE load IS NOT NULL)),
sums AS (SELECT *, sum(p) OVER (PARTITION BY weekday, hour, channel ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM terms),
needed AS (SELECT weekday, hour, channel, min(k) AS agents_needed
           FROM (SELECT *, p * k / (k - load) AS queue FROM sums WHERE k > load)
           WHERE 1 - queue / (below + queue) * exp(-(k - load) * 300 / handle_s) >= 0.8 GROUP BY ALL)
SELECT CAST(l.weekday AS INTEGER) AS weekday, CAST(l.hour AS INTEGER) AS hour, l.channel, arrivals, handle_s, load, agents_needed
FROM loads l LEFT JOIN needed n ON n.weekday = l.weekday AND n.hour = l.hour AND n.channel IS NOT DISTINCT FROM l.channel
"""

FAIR_AGENT_COMPARISON_SQL = f"""
WITH {STAR_CTES.strip()},
kinds AS (SELECT agent_key, handle_s, csat, avg(handle_s) OVER kind AS team_handle_s, avg(csat) OVER kind AS team_csat
          FROM fact_contact WINDOW kind AS (PARTITION BY {_channel('channel')}, reason_key))
SELECT agent_name, count(handle_s) AS timed, avg(handle_s) AS avg_handle_s, avg(team_handle_s) FILTER (WHERE handle_s IS NOT NULL) AS expected_handle_s,
       count(csat) AS rated, avg(csat) AS avg_csat, avg(team_csat) FILTER (WHERE csat IS NOT NULL) AS expected_csat
FROM kinds LEFT JOIN dim_agent USING (agent_key) GROUP BY agent_name
"""


def workforce_sql() -> dict[str, str]:
    """Job name to the SQL that states its result."""
    return {
        "agent_utilisation": AGENT_UTILISATION_SQL,
        "staffing_balance": STAFFING_BALANCE_SQL,
        "agent_absence": AGENT_ABSENCE_SQL,
        "service_level_by_month": SERVICE_LEVEL_BY_MONTH_SQL,
        "survey_response_by_agent": SURVEY_RESPONSE_BY_AGENT_SQL,
        "staffing_requirement": STAFFING_REQUIREMENT_SQL,
        "fair_agent_comparison": FAIR_AGENT_COMPARISON_SQL,
        "late_start_minutes": LATE_START_MINUTES_SQL,
    }
