"""Reference SQL (DuckDB dialect) for the article, stored-stage and raw-post jobs of
``news_jobs``, ``daily_jobs`` and ``post_jobs``, over the input tables registered as views
under their own names. It states each result a second way, row by row,
and the tests compare the Spark jobs with it."""

# Python's white space in RE2 syntax: RE2's \s lacks U+000B and the Unicode spaces.
_WS = (r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}")


def _tokens(col: str) -> str:
    return (f"list_filter(string_split_regex(lower(regexp_replace({col}, '[^\\p{{L}}{_WS}]', "
            f"'', 'g')), '[{_WS}]+'), lambda x: x <> '')")


_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"

CURRENT_ARTICLES = f"""
cur AS (
  SELECT id AS news_id, sectionId AS section_id, webPublicationDate AS web_publication_date,
         fields.headline AS headline, fields.bodyText AS body_text,
         CASE WHEN regexp_matches(trim(fields.wordcount, ' '), '^[+-]?[0-9]+$')
              THEN try_cast(trim(fields.wordcount, ' ') AS INTEGER) END AS wordcount,
         fields.shortUrl AS short_url, fields.productionOffice AS production_office,
         CASE WHEN regexp_matches(webPublicationDate, '{_ISO}')
              THEN CAST(try_cast(replace(webPublicationDate, 'Z', '') AS TIMESTAMP) AS DATE)
         END AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_date DESC,
                                     fields.bodyText DESC NULLS LAST) AS rn
        FROM articles) WHERE rn = 1),
arts AS (SELECT * FROM cur WHERE date IS NOT NULL),
stops AS (SELECT DISTINCT unnest({_tokens('word')}) AS word FROM stop_words),
words AS (SELECT date, unnest({_tokens('body_text')}) AS word FROM arts),
counts AS (SELECT date, word, count(*) AS count FROM words
           WHERE word NOT IN (SELECT word FROM stops) GROUP BY date, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY count DESC, word) AS rank
           FROM counts),
topics AS (SELECT date, word AS daily_top_word, count FROM ranked WHERE rank = 1)"""

SCORED = f"""
lex AS (SELECT word, polarity_milli FROM lexicon),
tok AS (SELECT news_id, unnest({_tokens('body_text')}) AS word FROM cur),
hits AS (SELECT news_id, count(*) AS hits, CAST(sum(polarity_milli) AS BIGINT) AS total
         FROM tok JOIN lex USING (word) GROUP BY news_id),
scores AS (SELECT c.news_id,
                  CASE WHEN c.body_text IS NULL THEN NULL ELSE coalesce(h.hits, 0) END AS hits,
                  CASE WHEN c.body_text IS NULL THEN NULL
                       WHEN coalesce(h.hits, 0) = 0 THEN 0.0
                       ELSE h.total / (1000.0 * h.hits) END AS sentiment
           FROM cur c LEFT JOIN hits h USING (news_id)),
topic_arts AS (SELECT a.*, t.daily_top_word, s.sentiment FROM arts a
               JOIN topics t USING (date) JOIN scores s USING (news_id)
               WHERE a.wordcount > 10 AND contains(lower(a.body_text), t.daily_top_word))"""

NEWS_KPI_BY_DAY_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED}
SELECT t.date, t.daily_top_word, t.count, count(ta.news_id) AS article_count,
       avg(ta.sentiment) AS average_sentiment
FROM topics t LEFT JOIN topic_arts ta USING (date)
GROUP BY t.date, t.daily_top_word, t.count"""

DAILY_TOP_WORD_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT t.date, t.daily_top_word, t.count, r2.count AS runner_up_count,
       coalesce(r2.count = t.count, false) AS tied
FROM topics t LEFT JOIN ranked r2 ON r2.date = t.date AND r2.rank = 2"""

WORD_COUNTS_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT date, word, count(*) AS count FROM words GROUP BY date, word"""

DAILY_WORD_RANKING_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT date, word, count, rank FROM ranked"""

TOPIC_PHRASE_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT date, string_agg(word, ' ' ORDER BY rank) AS topic_phrase, count(*) AS words
FROM ranked WHERE rank <= 3 GROUP BY date"""

DAILY_VOCABULARY_SQL = f"""
WITH {CURRENT_ARTICLES},
vocab AS (SELECT date, count(*) AS distinct_words, sum(count) AS tokens FROM counts
          GROUP BY date)
SELECT a.date, a.articles, coalesce(v.distinct_words, 0) AS distinct_words,
       CAST(coalesce(v.tokens, 0) AS BIGINT) AS tokens
FROM (SELECT date, count(*) AS articles FROM arts GROUP BY date) a
LEFT JOIN vocab v USING (date)"""

SCORE_ARTICLES_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED}
SELECT news_id, hits, sentiment FROM scores"""

LONG_ARTICLES_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT news_id, wordcount FROM cur WHERE wordcount > 10"""

CLEAN_HEADLINES_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT news_id, headline,
       trim(regexp_replace(headline, '[^A-Za-z]+', ' ', 'g'), ' ') AS clean_headline
FROM cur"""

MOST_NEGATIVE_ARTICLE_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED}
SELECT date, news_id, short_url, sentiment, headline FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY sentiment, news_id) AS k
  FROM topic_arts WHERE sentiment IS NOT NULL) WHERE k = 1"""

MOST_POSITIVE_ARTICLE_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED}
SELECT date, news_id, short_url, sentiment, headline FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY sentiment DESC, news_id) AS k
  FROM topic_arts WHERE sentiment IS NOT NULL) WHERE k = 1"""

OFFICE_SENTIMENT_BY_DAY_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED}
SELECT date, production_office, count(*) AS articles, avg(sentiment) AS average_sentiment
FROM topic_arts GROUP BY date, production_office"""

SECTION_SENTIMENT_BY_DAY_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED}
SELECT a.date, a.section_id, count(*) AS articles, count(s.sentiment) AS scored,
       avg(s.sentiment) AS average_sentiment
FROM arts a JOIN scores s USING (news_id) GROUP BY a.date, a.section_id"""

TOPIC_ARTICLES_WHOLE_WORD_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT news_id, date, daily_top_word,
       CAST(len(list_filter({_tokens('body_text')}, lambda x: x = daily_top_word)) AS BIGINT)
         AS occurrences
FROM arts JOIN topics USING (date)
WHERE wordcount > 10 AND list_contains({_tokens('body_text')}, daily_top_word)"""

CURRENT_ARTICLE_VERSIONS_SQL = """
SELECT id, landed_date, webPublicationDate AS web_publication_date,
       fields.wordcount AS wordcount, CAST(length(fields.bodyText) AS INTEGER) AS body_length,
       first_landed, landings
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_date DESC,
                                   fields.bodyText DESC NULLS LAST) AS rn,
             min(landed_date) OVER (PARTITION BY id) AS first_landed,
             count(*) OVER (PARTITION BY id) AS landings
      FROM articles) WHERE rn = 1"""

MISSING_ARTICLE_DAYS_SQL = """
SELECT CAST(d AS DATE) AS date
FROM range(DATE '2024-02-26', DATE '2024-04-26', INTERVAL 1 DAY) AS r(d)
WHERE CAST(d AS DATE) NOT IN (SELECT landed_date FROM articles WHERE landed_date IS NOT NULL)"""

FLATTEN_API_PAGES_SQL = """
SELECT page_key, query_date, page, CAST(pos AS INTEGER) AS position, r.id,
       r.sectionId AS section_id, r.webPublicationDate AS web_publication_date,
       r.fields.headline AS headline, r.fields.wordcount AS wordcount
FROM (SELECT page_key, query_date, page,
             unnest(response.results) AS r,
             unnest(range(1, len(response.results) + 1)) AS pos
      FROM news_pages WHERE len(response.results) > 0)"""

ARTICLES_IN_RANGE_SQL = f"""
WITH {CURRENT_ARTICLES}
SELECT news_id, web_publication_date,
       try_cast(replace(web_publication_date, 'Z', '') AS TIMESTAMP) AS publication_ts,
       CAST(row_number() OVER (ORDER BY try_cast(replace(web_publication_date, 'Z', '')
                                                  AS TIMESTAMP) DESC, news_id) AS INTEGER)
         AS position
FROM cur WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'"""

LEXICON_WORD_CONTRIBUTIONS_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED},
hit_words AS (SELECT ta.date, ta.news_id, unnest({_tokens('ta.body_text')}) AS word
              FROM topic_arts ta)
SELECT h.date, h.word, count(*) AS hits, count(*) * l.polarity_milli / 1000.0 AS polarity_sum,
       count(DISTINCT h.news_id) AS articles
FROM hit_words h JOIN lex l USING (word) GROUP BY h.date, h.word, l.polarity_milli"""

TOPIC_ARTICLE_SCORING_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED},
flat AS (SELECT id AS news_id, sectionName AS section_name FROM
         (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_date DESC,
                                       fields.bodyText DESC NULLS LAST) AS rn FROM articles)
         WHERE rn = 1)
SELECT ta.news_id, ta.section_id, f.section_name, ta.web_publication_date, ta.headline,
       ta.body_text, ta.wordcount, ta.short_url, ta.production_office,
       lower(ta.body_text) AS body_text_lower_words, ta.sentiment, ta.daily_top_word, ta.date
FROM topic_arts ta JOIN flat f USING (news_id)"""

RANKING_WITH_AVERAGE_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED},
averages AS (SELECT date, avg(sentiment) AS average_sentiment_column FROM topic_arts
             GROUP BY date)
SELECT r.date, r.word, r.count, CAST(r.rank AS INTEGER) AS rank, a.average_sentiment_column
FROM ranked r LEFT JOIN averages a USING (date)"""

ARTICLE_INDEX_LOAD_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED}
SELECT news_id, date, daily_top_word, sentiment, short_url, headline FROM topic_arts
WHERE news_id NOT IN (SELECT doc_id FROM index_docs WHERE index_name = 'news_articles')"""

DAILY_DIGEST_JOB_SQL = f"""
WITH {CURRENT_ARTICLES}, {SCORED},
per_day AS (SELECT date, daily_top_word, count(*) AS article_count FROM topic_arts
            GROUP BY date, daily_top_word),
neg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date
                                                    ORDER BY sentiment, news_id) AS k
                       FROM topic_arts WHERE sentiment IS NOT NULL) WHERE k = 1),
pos AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date
                                                    ORDER BY sentiment DESC, news_id) AS k
                       FROM topic_arts WHERE sentiment IS NOT NULL) WHERE k = 1)
SELECT c.date, c.daily_top_word, c.article_count,
       n.short_url AS negative_url, n.sentiment AS negative_sentiment,
       trim(regexp_replace(n.headline, '[^A-Za-z]+', ' ', 'g'), ' ') AS negative_headline,
       p.short_url AS positive_url, p.sentiment AS positive_sentiment,
       trim(regexp_replace(p.headline, '[^A-Za-z]+', ' ', 'g'), ' ') AS positive_headline
FROM per_day c JOIN neg n USING (date) JOIN pos p USING (date)"""

LAND_MISSING_DAYS_SQL = """
SELECT CAST(query_date AS DATE) AS landed_date, r.id, r.sectionId AS section_id,
       r.webPublicationDate AS web_publication_date, r.fields.headline AS headline,
       r.fields.bodyText AS body_text, r.fields.wordcount AS wordcount,
       timezone('UTC', fetched_at) AS fetched_at, page
FROM (SELECT query_date, fetched_at, page, unnest(response.results) AS r FROM news_pages)
WHERE CAST(query_date AS DATE) NOT IN (SELECT landed_date FROM articles)"""

ARTICLE_QUALITY_REPORT_SQL = f"""
WITH rows_ AS (
  SELECT a.*, count(*) OVER (PARTITION BY id) AS id_rows,
         CASE WHEN regexp_matches(trim(fields.wordcount, ' '), '^[+-]?[0-9]+$')
              THEN try_cast(trim(fields.wordcount, ' ') AS INTEGER) END AS wc,
         CASE WHEN regexp_matches(webPublicationDate, '{_ISO}')
              THEN CAST(try_cast(replace(webPublicationDate, 'Z', '') AS TIMESTAMP) AS DATE)
         END AS pub_day
  FROM articles a),
copies AS (SELECT landed_date, count(*) - count(DISTINCT (id, type, sectionId, sectionName,
                  webPublicationDate, webTitle, webUrl, pillarName, fields)) AS exact_copies
           FROM articles GROUP BY landed_date)
SELECT r.landed_date, count(*) AS rows, any_value(c.exact_copies) AS exact_copies,
       count(*) FILTER (WHERE id_rows > 1) AS repeated_ids,
       count(*) FILTER (WHERE fields.bodyText IS NULL OR trim(fields.bodyText, ' ') = '')
         AS null_body,
       count(*) FILTER (WHERE wc IS NULL) AS bad_wordcount,
       count(*) FILTER (WHERE webPublicationDate IS NULL
                        OR NOT regexp_matches(webPublicationDate, '{_ISO}')) AS bad_date,
       count(*) FILTER (WHERE wc <= 10) AS short,
       count(*) FILTER (WHERE pub_day < r.landed_date) AS late
FROM rows_ r JOIN copies c USING (landed_date) GROUP BY r.landed_date"""

SCAN_LANDED_ARTICLES_SQL = f"""
SELECT id AS news_id, sectionId AS section_id, sectionName AS section_name,
       webPublicationDate AS web_publication_date, fields.headline AS headline,
       fields.bodyText AS body_text,
       CASE WHEN regexp_matches(trim(fields.wordcount, ' '), '^[+-]?[0-9]+$')
            THEN try_cast(trim(fields.wordcount, ' ') AS INTEGER) END AS wordcount,
       fields.shortUrl AS short_url, fields.productionOffice AS production_office, landed_date,
       CASE WHEN regexp_matches(webPublicationDate, '{_ISO}')
            THEN CAST(try_cast(replace(webPublicationDate, 'Z', '') AS TIMESTAMP) AS DATE)
       END AS date
FROM articles"""

INDEX_PREVIEW_SQL = """
SELECT index_name, CAST(place AS INTEGER) AS place, doc_id,
       timezone('UTC', stored_at) AS stored_at
FROM (SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY doc_id) AS place
      FROM index_docs) WHERE place <= 10"""

FLATTEN_POSTS_SQL = """
SELECT id AS tweet_id, created_at AS tweet_created_at, text, "user".id AS user_id,
       "user".name AS name, "user".created_at AS user_acount_created_at,
       "user".location AS location, "user".url AS url, "user".protected AS protected,
       "user".verified AS verified, "user".followers_count AS followers_count,
       "user".friends_count AS friends_count, "user".listed_count AS listed_count,
       "user".favourites_count AS favourites_count, "user".statuses_count AS statuses_count,
       "user".withheld_in_countries AS withheld_in_countries
FROM raw_posts"""

# Day of a social API time such as 'Mon Apr 11 09:15:00 +0200 2022', in UTC.
_POST_DAY = ("CAST(timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) "
             "AS DATE)")

POST_LANGUAGE_MIX_SQL = f"""
SELECT day AS date, lang, count(*) AS posts, count(DISTINCT id) AS distinct_posts
FROM (SELECT {_POST_DAY} AS day, lang, id FROM raw_posts
      WHERE regexp_matches(created_at,
            '^[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9:]{{8}} [+-][0-9]{{4}} [0-9]{{4}}$'))
WHERE day IS NOT NULL
GROUP BY day, lang"""

SCORE_POSTS_SQL = f"""
WITH lex AS (SELECT word, polarity_milli FROM lexicon),
numbered AS (SELECT row_number() OVER () AS rid, id, text FROM raw_posts),
tok AS (SELECT rid, unnest({_tokens('text')}) AS word FROM numbered),
hits AS (SELECT rid, count(*) AS hits, CAST(sum(polarity_milli) AS BIGINT) AS total
         FROM tok JOIN lex USING (word) GROUP BY rid)
SELECT n.id,
       CASE WHEN n.text IS NULL THEN NULL ELSE coalesce(h.hits, 0) END AS hits,
       CASE WHEN n.text IS NULL THEN NULL WHEN coalesce(h.hits, 0) = 0 THEN 0.0
            ELSE h.total / (1000.0 * h.hits) END AS sentiment
FROM numbered n LEFT JOIN hits h USING (rid)"""

TOPIC_POSTS_SQL = f"""
WITH {CURRENT_ARTICLES},
dated AS (SELECT id, "user".id AS user_id, lang, text, {_POST_DAY} AS day FROM raw_posts
          WHERE regexp_matches(created_at,
                '^[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9:]{{8}} [+-][0-9]{{4}} [0-9]{{4}}$'))
SELECT p.id, p.user_id, p.day AS date, t.daily_top_word
FROM dated p JOIN topics t ON t.date = p.day
WHERE p.lang = 'en' AND list_contains({_tokens('p.text')}, t.daily_top_word)"""
