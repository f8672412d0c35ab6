"""DuckDB reference queries for the ad hoc jobs with default arguments."""

from tallyhouse.jobs.load_sql import build_trim_sql
from tallyhouse.jobs.reports_sql import WITH_SALES

REGION_CATEGORY_TOTALS = f"""{WITH_SALES}
SELECT region_name, category_name, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, round(sum(amount), 2)::DOUBLE AS total
FROM located JOIN dim_category USING (category_id) GROUP BY ALL
"""

CLEAN_REPLIES = f"""
SELECT request_id, coalesce(starts_with(reply, '```'), false) AS fenced,
       CASE WHEN NOT fenced THEN reply
            WHEN regexp_matches(inside, '^[sS][qQ][lL]') THEN {build_trim_sql("substr(inside, 4)")}
            ELSE inside END AS clean_sql
FROM (SELECT request_id, {build_trim_sql("sql_text")} AS reply, {build_trim_sql("trim(reply, '`')")} AS inside
      FROM sql_requests WHERE from_model)
"""

REQUEST_VERDICTS = rf"""
SELECT request_id, from_model,
       CASE WHEN coalesce(len(words), 0) = 0 THEN 'empty'
            WHEN regexp_matches(code, '(?s);.*\w') THEN 'several'
            WHEN list_has_any(words, ['INSERT', 'UPDATE', 'DELETE', 'MERGE',
                                      'CREATE', 'DROP', 'ALTER', 'TRUNCATE']) THEN 'writes'
            WHEN words[1] IN ('SELECT', 'WITH') THEN 'query'
            ELSE 'other' END AS verdict
FROM (SELECT request_id, from_model,
             regexp_replace(if(from_model, clean_sql, sql_text),
                            '(?s)--[^\n]*|/\*.*?(\*/|$)|''.*?(''|$)|".*?("|$)|`.*?(`|$)', ' ', 'g')
                 AS code,
             [upper(word) FOR word IN regexp_extract_all(code, '\w+')] AS words
      FROM sql_requests LEFT JOIN ({CLEAN_REPLIES}) USING (request_id))
"""
