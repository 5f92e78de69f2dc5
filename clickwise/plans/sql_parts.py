"""Shared pieces of the DuckDB reference SQL used to test the jobs.

Each job module states, next to its Spark code, a SQL query that computes the
same result over the input tables registered as views under their own names
(``ad_impressions``, ``score_requests``, ``browse_log``,
``submission_template``). The pieces below are the common cleaning steps.
"""

from __future__ import annotations


def clean_sql(col: str) -> str:
    """Trim, then map the null tokens to NULL (DuckDB)."""
    return f"CASE WHEN trim({col}) IN ('', 'NA', 'NAN', 'NULL') THEN NULL ELSE trim({col}) END"


# The cleaned, de-duplicated browsing log.
CLEAN_LOG_CTE = f"""clean_log AS (
  SELECT DISTINCT date_time, user_id, {clean_sql('product')} AS product, {clean_sql('action')} AS action
  FROM browse_log
)"""

_IMPRESSION_COLS = """session_id, date_time, user_id, {product} AS product, campaign_id, webpage_id,
    product_category_1, user_group_id, {gender} AS gender, age_level, user_depth,
    city_development_index""".format(product=clean_sql("product"), gender=clean_sql("gender"))

# Clean, one-row-per-session impressions of both tables, invalid sessions removed.
CLEAN_IMPRESSIONS_CTE = f"""stacked AS (
  SELECT {_IMPRESSION_COLS}, is_click, TRUE AS is_train FROM ad_impressions
  UNION ALL
  SELECT {_IMPRESSION_COLS}, CAST(NULL AS INTEGER) AS is_click, FALSE AS is_train FROM score_requests
), valid AS (
  SELECT session_id FROM stacked GROUP BY session_id
  HAVING count(DISTINCT is_train) = 1
     AND NOT bool_or(is_train AND coalesce(is_click NOT IN (0, 1), TRUE))
), imp AS (
  SELECT DISTINCT s.* FROM stacked s SEMI JOIN valid USING (session_id)
)"""

# Clean labelled sessions only (reads ad_impressions alone).
CLEAN_LABELLED_CTE = f"""lab_rows AS (
  SELECT {_IMPRESSION_COLS}, is_click, TRUE AS is_train FROM ad_impressions
), lab_valid AS (
  SELECT session_id FROM lab_rows GROUP BY session_id
  HAVING NOT bool_or(coalesce(is_click NOT IN (0, 1), TRUE))
), lab AS (
  SELECT DISTINCT s.* FROM lab_rows s SEMI JOIN lab_valid USING (session_id)
)"""

# Imputed demographics over a relation ``{src}``.
IMPUTED_COLS = """coalesce(user_group_id, 3) AS user_group_id, coalesce(gender, 'Unknown') AS gender,
    coalesce(age_level, 3) AS age_level, coalesce(user_depth, 3) AS user_depth,
    coalesce(city_development_index, 2) AS city_development_index"""

# Per-(user, product) history and per-user summary over clean_log.
HISTORY_CTE = """daily AS (
  SELECT user_id, product, CAST(date_time AS DATE) AS day,
         CAST(sum(CASE WHEN action = 'view' THEN 1 ELSE 0 END) AS BIGINT) AS frequent_views,
         CAST(sum(CASE WHEN action = 'interest' THEN 1 ELSE 0 END) AS BIGINT) AS frequent_interests,
         max(date_time) AS last_time
  FROM clean_log GROUP BY ALL
), pairs AS (
  SELECT user_id, product,
         CAST(sum(frequent_views) AS BIGINT) AS view_counts,
         CAST(sum(frequent_interests) AS BIGINT) AS interested_counts,
         CAST(count(*) AS BIGINT) AS days_viewed,
         max(last_time) AS last_viewed_date,
         max(frequent_views) AS max_frequent_views,
         max(frequent_interests) AS max_frequent_interests
  FROM daily GROUP BY ALL
), users AS (
  SELECT p.user_id, p.number_of_products, p.tot_views, p.tot_interests, d.days_spent_online
  FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS number_of_products,
               CAST(sum(view_counts) AS BIGINT) AS tot_views,
               CAST(sum(interested_counts) AS BIGINT) AS tot_interests
        FROM pairs GROUP BY user_id) p
  JOIN (SELECT user_id, CAST(count(DISTINCT day) AS BIGINT) AS days_spent_online
        FROM daily GROUP BY user_id) d USING (user_id)
)"""


def ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN {den} IS NULL THEN NULL WHEN {den} = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / {den} END"


def behaviour_cte(owner: str) -> str:
    """Impressions with the fifteen history features (before the sentinel fill).

    ``pairs`` and ``users`` hold one history per ``owner``: ``user_id`` or ``session_id``.
    """
    return f"""beh_join AS (
  SELECT i.*, p.view_counts, p.interested_counts, p.days_viewed, p.last_viewed_date,
         p.max_frequent_views, p.max_frequent_interests,
         u.number_of_products, u.tot_views, u.tot_interests, u.days_spent_online
  FROM imp i
  LEFT JOIN pairs p ON p.{owner} IS NOT DISTINCT FROM i.{owner} AND p.product IS NOT DISTINCT FROM i.product
  LEFT JOIN users u ON u.{owner} IS NOT DISTINCT FROM i.{owner}
), beh_fill AS (
  SELECT * REPLACE (
    coalesce(view_counts, 0) AS view_counts, coalesce(interested_counts, 0) AS interested_counts,
    coalesce(days_viewed, 0) AS days_viewed, coalesce(max_frequent_views, 0) AS max_frequent_views,
    coalesce(max_frequent_interests, 0) AS max_frequent_interests,
    coalesce(days_spent_online, 0) AS days_spent_online,
    coalesce(last_viewed_date, date_time) AS last_viewed_date)
  FROM beh_join
), beh AS (
  SELECT *,
    {ratio_sql('interested_counts', 'view_counts')} AS interested_fraction,
    {ratio_sql('tot_interests', 'tot_views')} AS user_interest_fraction,
    {ratio_sql('view_counts', 'days_viewed')} AS views_per_day,
    CAST(CAST(date_time AS DATE) - CAST(last_viewed_date AS DATE) AS INTEGER) AS days_since_last_viewed,
    CAST(view_counts <> 0 AS INTEGER) AS viewed_before_flag,
    CAST(interested_counts > 0 AS INTEGER) AS interested_flag
  FROM beh_fill
)"""


BEHAVIOUR_CTE = behaviour_cte("user_id")
