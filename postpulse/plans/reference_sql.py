"""DuckDB SQL fragments that restate the jobs independently, for checking them.

Each job module builds a ``<NAME>_SQL`` constant from these pieces; tests run
that SQL in DuckDB over the same Parquet tables (registered as views under
their table names) and compare with the Spark job.  The scorer here is a
join-and-window formulation, unlike the array expressions the jobs use.
"""

# Feed messages parsed as JSON; posts are JSON objects with an effective text.
FEED_POSTS = r"""
feed_parsed AS (
  SELECT msg_seq, received_at, track, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j0
  FROM feed_messages
),
feed_status AS (
  SELECT *,
         CASE WHEN j0 IS NOT NULL AND json_type(j0) = 'OBJECT' THEN j0 END AS j,
         CASE WHEN j0 IS NULL OR json_type(j0) <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(j0->>'$.extended_tweet.full_text', j0->>'$.text') IS NULL THEN 'no_text'
              ELSE 'post' END AS status
  FROM feed_parsed
),
feed_posts AS (
  SELECT msg_seq, received_at, track,
         CAST(j->>'$.id' AS BIGINT) AS id,
         j->>'$.text' AS text,
         j->>'$.extended_tweet.full_text' AS full_text,
         coalesce(j->>'$.extended_tweet.full_text', j->>'$.text') AS post_text,
         j->>'$.place.country_code' AS country_code,
         coalesce(nullif(j->>'$.place.country_code', ''), '??') AS country,
         j->>'$.lang' AS lang,
         CAST(j->>'$.user.id' AS BIGINT) AS user_id,
         json_extract_string(j, '$.entities.hashtags[*].text') AS hashtags
  FROM feed_status
  WHERE status = 'post'
)"""

# Cleaning of a post's effective text: line feeds to spaces, then one pass of deletions.
CLEAN_POST = r"""regexp_replace(replace(post_text, chr(10), ' '), ' p_[A-Z]{2}$|#|:|RT|@[A-Za-z0-9_]+|http\S+', '', 'g')"""

# Cleaning of a tagged line.  The marker may sit before a final line terminator,
# which stays; no other deletion can overlap the marker, so two passes equal one.
CLEAN_LINE = r"""regexp_replace(
    regexp_replace(value, ' p_[A-Z]{2}(\r\n|[\r\n\x{85}\x{2028}\x{2029}])?$', '\1'),
    '#|:|RT|@[A-Za-z0-9_]+|http\S+', '', 'g')"""

# Phrase-matching tokens of a post.
MATCH_TOKENS = r"""regexp_extract_all(lower(post_text), '[\p{L}\p{N}_]+')"""

# Polarity and subjectivity of ``scoring_input(k, clean)`` as ``scores(k, polarity, subjectivity)``.
SCORES = r"""
scoring_tokens AS (
  SELECT k, generate_subscripts(tk, 1) AS i, unnest(tk) AS tok
  FROM (SELECT k, regexp_extract_all(clean, '[\p{L}'']+') AS tk FROM scoring_input)
),
scoring_hits AS (
  SELECT t.k, t.i, l.kind,
         CASE WHEN l.kind = 'term' THEN coalesce(l.polarity, 0.0) ELSE l.polarity END AS polarity,
         CASE WHEN l.kind = 'term' THEN coalesce(l.subjectivity, 0.0) ELSE l.subjectivity END AS subjectivity,
         CASE WHEN l.kind = 'modifier' THEN coalesce(l.factor, 1.0) ELSE l.factor END AS factor
  FROM scoring_tokens t LEFT JOIN lexicon l ON lower(t.tok) = l.word
),
scoring_ctx AS (
  SELECT *, lag(kind, 1) OVER w AS k1, lag(factor, 1) OVER w AS f1, lag(kind, 2) OVER w AS k2
  FROM scoring_hits WINDOW w AS (PARTITION BY k ORDER BY i)
),
scoring_terms AS (
  SELECT k,
         CASE WHEN coalesce(k1 = 'negator', false) OR (coalesce(k1 = 'modifier', false) AND coalesce(k2 = 'negator', false))
              THEN -0.5 ELSE 1.0 END
         * least(greatest(polarity * CASE WHEN k1 = 'modifier' THEN f1 ELSE 1.0 END, -1.0), 1.0) AS p,
         least(greatest(subjectivity * CASE WHEN k1 = 'modifier' THEN f1 ELSE 1.0 END, 0.0), 1.0) AS s
  FROM scoring_ctx WHERE kind = 'term'
),
scores AS (
  SELECT si.k, coalesce(avg(st.p), 0.0) AS polarity, coalesce(avg(st.s), 0.0) AS subjectivity
  FROM scoring_input si LEFT JOIN scoring_terms st ON si.k = st.k
  GROUP BY si.k
)"""

# Full Unicode lower case of a hashtag: DuckDB's lower maps "İ" to one letter, the full mapping to two.
def full_lower(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


SUMMARY_SELECT = """count(*) AS tweets_by_country,
       avg(polarity) AS avg_polarity, stddev_pop(polarity) AS std_polarity,
       avg(subjectivity) AS avg_subjectivity, stddev_pop(subjectivity) AS std_subjectivity"""

# First-wins country dimension.
DIMENSION = """
dim AS (
  SELECT alpha2, arg_min(country_name, row_no) AS country_name, arg_min(alpha3, row_no) AS alpha3,
         arg_min(latitude, row_no) AS latitude, arg_min(longitude, row_no) AS longitude,
         min(row_no) AS row_no, arg_min(numeric_code, row_no) AS numeric_code
  FROM countries GROUP BY alpha2
)"""

GEO_SELECT = """CASE WHEN x.country = '??' THEN 'No info' ELSE dim.country_name END AS country_name,
       CASE WHEN x.country = '??' THEN 'ATA' ELSE dim.alpha3 END AS alpha3,
       CASE WHEN x.country = '??' THEN 0.0 ELSE dim.latitude END AS latitude,
       CASE WHEN x.country = '??' THEN 0.0 ELSE dim.longitude END AS longitude"""

# The summary of tagged lines by the country marker ending them.
LINE_SUMMARY = f"""
WITH scoring_input AS (SELECT line_seq AS k, {CLEAN_LINE} AS clean, right(value, 2) AS country FROM feed_lines),
{SCORES}
SELECT country, {SUMMARY_SELECT}
FROM scoring_input JOIN scores USING (k)
GROUP BY country
"""
