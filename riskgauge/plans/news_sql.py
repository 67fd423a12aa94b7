"""The results of :mod:`riskgauge.plans.news`, stated in DuckDB SQL."""

from riskgauge.plans.bars_sql import parse_date_prefix

IS_VALID_HEADLINE = r"(news_date IS NOT NULL AND regexp_matches(headline, '[^\p{Z}\t-\r\x{85}]')) IS TRUE"

_PARSED_RESPONSES = """
SELECT *, if(json_type(document) = 'OBJECT',
             if((document ->> '$.status') = 'ok', 'ok', 'error'), 'failed') AS outcome,
       if(outcome = 'ok', json_extract(document, '$.articles[*]'), []) AS articles
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS document FROM news_responses)"""

NEWS_FLATTEN = f"""
SELECT response_id, article_no, run_id, sector_tag, query_rank,
       {parse_date_prefix("(article ->> '$.publishedAt')")} AS news_date,
       article ->> '$.title' AS headline, article ->> '$.source.name' AS source_name
FROM (
    SELECT response_id, run_id, sector_tag, query_rank, unnest(articles) AS article,
           generate_subscripts(articles, 1)::INT AS article_no
    FROM ({_PARSED_RESPONSES}))"""

NEWS_INGEST_AUDIT = f"""
SELECT response_id, run_id, sector_tag, outcome, len(articles)::INT AS article_count,
       if(outcome = 'error', document ->> '$.message', NULL) AS message
FROM ({_PARSED_RESPONSES})"""

NEWS_DEDUP_AUDIT = f"""
WITH runs AS (SELECT run_id, count(DISTINCT response_id) AS n FROM news_responses GROUP BY run_id)
SELECT run_id, any_value(n) AS response_count, count(article_no) AS article_count,
       count(article_no) FILTER (NOT {IS_VALID_HEADLINE}) AS unusable_count,
       count(*) FILTER ({IS_VALID_HEADLINE}) - count(DISTINCT headline) FILTER ({IS_VALID_HEADLINE}) AS duplicate_count,
       count(DISTINCT headline) FILTER ({IS_VALID_HEADLINE}) AS kept_count
FROM runs LEFT JOIN ({NEWS_FLATTEN}) USING (run_id) GROUP BY run_id"""

STREAM_NEWS_INGEST = f"""
SELECT headline, response_id, article_no, news_date, source_name, sector_tag,
       count(*) OVER (PARTITION BY headline) AS sightings
FROM ({NEWS_FLATTEN}) WHERE {IS_VALID_HEADLINE}
QUALIFY row_number() OVER (PARTITION BY headline ORDER BY query_rank, response_id, article_no) = 1
"""

ARTICLE_MATCHES = """
SELECT sector_tag, article_id, query_rank, category, published_at, title AS headline,
       publisher.display_name AS source_name
FROM articles JOIN news_queries
  ON contains(lower(title), lower(sector_tag)) OR contains(lower(description), lower(sector_tag))
WHERE lang = 'en'"""

HEADLINE_SEARCH = f"""
SELECT * FROM ({ARTICLE_MATCHES})
WHERE published_at::DATE BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'"""

LATEST_PER_QUERY = f"""
SELECT sector_tag,
       (row_number() OVER (PARTITION BY sector_tag ORDER BY published_at DESC, article_id))::INT
           AS recency_rank,
       article_id, published_at, headline
FROM ({HEADLINE_SEARCH}) QUALIFY recency_rank <= 50"""

VALID_HEADLINES = f"""
SELECT DISTINCT headline_id, news_date, headline, source_name, sector_tag
FROM headlines WHERE {IS_VALID_HEADLINE}"""

DEDUP_HEADLINES = f"""
SELECT headline_id, news_date, headline, source_name, sector_tag, query_rank,
       count(*) OVER (PARTITION BY headline) AS copies
FROM (SELECT DISTINCT * FROM headlines) WHERE {IS_VALID_HEADLINE}
QUALIFY row_number() OVER (
    PARTITION BY headline ORDER BY query_rank, published_at DESC NULLS LAST, headline_id) = 1"""

HEADLINES_NEWEST_FIRST = f"""
SELECT headline_id, row_number() OVER (ORDER BY news_date DESC, headline_id) AS feed_position,
       news_date, headline, sector_tag
FROM ({DEDUP_HEADLINES})"""

QUERY_OVERLAP = f"""
WITH found AS (
    SELECT sector_tag, headline, count(*) OVER (PARTITION BY sector_tag) AS own_count
    FROM (SELECT DISTINCT sector_tag, headline FROM headlines WHERE {IS_VALID_HEADLINE}))
SELECT a.sector_tag, b.sector_tag AS other_tag, count(*) AS shared_count, a.own_count,
       count(*) / a.own_count AS shared_share
FROM found a JOIN found b ON a.headline = b.headline AND a.sector_tag <> b.sector_tag
GROUP BY a.sector_tag, b.sector_tag, a.own_count"""

EXACT_DISTINCT_HEADLINES = f"""
SELECT sector_tag, period, count(*) AS row_count, count(DISTINCT headline) AS distinct_count
FROM (SELECT *, unnest(['all', strftime(news_date, '%Y-%m')]) AS period FROM headlines)
WHERE {IS_VALID_HEADLINE} GROUP BY ALL"""
