"""Reference SQL for the demand jobs, in DuckDB's dialect, used to test them."""

from __future__ import annotations

from deskpulse.plans.workforce_sql import NEWEST_CONTACTS, _channel

CUSTOMER_CASES_SQL = f"""
WITH {NEWEST_CONTACTS},
scores AS (SELECT contact_id, sum(score) AS total, count(score) AS rated
           FROM (SELECT contact_id, CAST(round(CAST(csat AS DECIMAL(18, 6)), 1) AS DECIMAL(3, 1)) AS score FROM survey_responses) GROUP BY contact_id),
placed AS (SELECT *, {_channel('channel')} AS tidy, row_number() OVER (PARTITION BY customer_id ORDER BY work_date, queued_at_s NULLS FIRST, contact_id) AS place
           FROM newest WHERE customer_id IS NOT NULL AND work_date IS NOT NULL),
steps AS (SELECT b.*, a.place IS NULL OR b.work_date - a.work_date > 7 AS opens, a.tidy IS DISTINCT FROM b.tidy AS moved
          FROM placed b LEFT JOIN placed a ON a.customer_id = b.customer_id AND a.place = b.place - 1),
cases AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY customer_id ORDER BY place) AS n FROM steps)
SELECT customer_id, min(work_date) AS first_day, max(work_date) AS last_day, count(*) AS contacts,
       first(tidy ORDER BY place) AS first_channel, last(tidy ORDER BY place) AS last_channel,
       count(*) FILTER (WHERE moved AND NOT opens) AS switches, CAST(sum(total) AS DOUBLE) / nullif(sum(rated), 0) AS csat
FROM cases LEFT JOIN scores USING (contact_id) GROUP BY customer_id, n
"""


def demand_sql() -> dict[str, str]:
    """Job name to the SQL that states its result."""
    return {"customer_cases": CUSTOMER_CASES_SQL}
