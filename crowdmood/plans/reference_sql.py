"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant restates one job over the landed tables, registered as views
under their table names (``forum_posts``, ``tweets``, ``coins``, ...), with
the same parameters as the job's defaults.  The tests run both and compare
the rows; these statements are a second, independent reading of each job's
rules, not a code path of the library.

Times are returned as UTC wall-clock ``TIMESTAMP`` values.  Jobs whose
result is approximate (sketches) or depends on a model fit have no entry.
"""

from __future__ import annotations

# Spark's built-in English stop-word list (the default of the text cleaner).
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her "
    "hers herself it its itself they them their theirs themselves what which who whom this that these "
    "those am is are was were be been being have has had having do does did doing a an the and but if "
    "or because as until while of at by for with about against between into through during before after "
    "above below to from up down in out on off over under again further then once here there when where "
    "why how all any both each few more most other some such no nor not only own same so than too very s "
    "t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd "
    "they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't "
    "couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's would"
).split()

# The 28 emotion labels, the three sentiment labels and the shared slang terms.
EMOTIONS = ("admiration amusement anger annoyance approval caring confusion curiosity desire disappointment "
            "disapproval disgust embarrassment excitement fear gratitude grief joy love nervousness optimism "
            "pride realization relief remorse sadness surprise neutral").split()
SLANG = ("HODL", "FOMO", "DYOR", "WAGMI", "moon", "rugpull", "rekt")
KEYWORDS = ("crpto", "bitcoin", "moon", "hodl", "pump", "dump", "rekt", "whale", "ath", "fomo", "bull", "bear", "atl")
COMMUNITIES = ("CryptoCurrency", "CryptoMarkets", "BitcoinBeginners", "CryptoMoonShots")


def _list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _in(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


# Unicode whitespace as Python's str.split sees it.
_WS = r"\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}"
_NOT_WORD = r"[^\p{L}\p{N}_]"
_PAIR = rf"(^|{_NOT_WORD})[A-Za-z]{{2,5}}-USD($|{_NOT_WORD})"
_PUNCT = "!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~"


def _clean(expr: str) -> str:
    s = f"regexp_replace({expr}, 'http[^{_WS}]+', '', 'g')"
    s = rf"regexp_replace({s}, '\$[A-Za-z0-9]+', '', 'g')"
    # A pair's boundary character is consumed by the match, so a second pass
    # catches pairs separated by a single character.
    s = rf"regexp_replace(regexp_replace({s}, '{_PAIR}', '\1\2', 'g'), '{_PAIR}', '\1\2', 'g')"
    s = rf"regexp_replace({s}, '\p{{Nd}}+', '', 'g')"
    # Capital I with dot lower-cases to 'i' plus a combining dot above, as in
    # Spark and Python; DuckDB's lower drops the dot, so it is spelled out.
    s = f"lower(replace(translate({s}, '{_PUNCT}', ''), chr(304), 'i' || chr(775)))"
    words = f"regexp_split_to_array({s}, '[{_WS}]+')"
    kept = f"list_filter({words}, lambda w: w <> '' AND NOT list_contains({_list(STOP_WORDS)}, w))"
    return f"array_to_string({kept}, ' ')"


_POST_TEXT = "coalesce(title, '') || ' ' || coalesce(selftext, '')"
_POST_TS = "make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT))"


def _epoch(day: str) -> str:
    return f"epoch(TIMESTAMP '{day} 00:00:00')"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _matches_keywords(expr: str) -> str:
    toks = rf"regexp_split_to_array({expr}, '[^\p{{L}}\p{{Nd}}]+')"
    return f"list_has_any(list_transform({toks}, lambda t: lower(t)), {_list(KEYWORDS)})"


def _h(text: str, label: str) -> str:
    return f"CAST(('0x' || substr(md5({text} || '|' || '{label}'), 1, 4)) AS INTEGER) / 65536.0"


_BIAS_CASE = """CASE
  WHEN {e} IN ('excitement', 'optimism', 'desire', 'amusement', 'curiosity', 'surprise') THEN 'FOMO'
  WHEN {e} IN ('approval', 'admiration', 'gratitude', 'love', 'caring', 'pride') THEN 'Herding'
  WHEN {e} IN ('fear', 'nervousness', 'disappointment', 'confusion', 'realization', 'embarrassment') THEN 'Panic Selling'
  WHEN {e} IN ('sadness', 'remorse', 'grief', 'relief', 'disapproval') THEN 'Loss Aversion'
  WHEN {e} IN ('anger', 'annoyance', 'disgust') THEN 'Revenge Trading'
  WHEN {e} = 'joy' THEN 'Overconfidence Bias'
  WHEN {e} = 'neutral' THEN 'Neutral'
  ELSE 'None' END"""


def _bias(expr: str) -> str:
    return _BIAS_CASE.format(e=expr)


# ---------------------------------------------------------------- posts

def _prepared(src: str) -> str:
    return f"""prepared AS (
  SELECT post_id, CAST({_POST_TS} AS DATE) AS date, post, {_POST_TS} AS created_at
  FROM (SELECT *, {_clean(_POST_TEXT)} AS post FROM {src}) WHERE post <> '')"""

_DAILY_TEXT = """daily_text AS (
  SELECT date, string_agg(post, ' ' ORDER BY created_at, post_id, post) AS text, count(*) AS n_posts
  FROM prepared GROUP BY date)"""

_CHUNKS = """toks AS (SELECT date, string_split(text, ' ') AS t FROM daily_text WHERE text <> ''),
chunks AS (
  SELECT date, CAST(k AS INTEGER) AS chunk_no,
         array_to_string(t[k * 510 + 1 : k * 510 + 510], ' ') AS chunk,
         CAST(len(t[k * 510 + 1 : k * 510 + 510]) AS INTEGER) AS n_tokens
  FROM toks, range(0, CAST(ceil(len(t) / 510.0) AS BIGINT)) AS r(k))"""

_SCORES = f"""labels AS (SELECT unnest({_list(EMOTIONS)}) AS label),
scores AS (SELECT date, chunk_no, label, {_h('chunk', "' || label || '")} AS score FROM chunks, labels)"""

_DAILY_BIAS = f"""n_chunks AS (SELECT date, count(*) AS n FROM chunks GROUP BY date),
means AS (SELECT s.date, label, sum(score) / n.n AS score FROM scores s JOIN n_chunks n USING (date)
          GROUP BY s.date, label, n.n),
top AS (SELECT date, label AS top_emotion, score AS top_score FROM (
          SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, label) AS rn FROM means)
        WHERE rn = 1),
daily_bias AS (
  SELECT d.date, CASE WHEN top_emotion IS NULL THEN 'None' ELSE {_bias('top_emotion')} END AS bias,
         top_emotion, top_score
  FROM daily_text d LEFT JOIN top USING (date))"""


def _bias_pipeline(src: str) -> str:
    """CTEs from ``src`` (raw post rows) to ``daily_bias``."""
    return ",\n".join([_prepared(src), _DAILY_TEXT, _CHUNKS, _SCORES, _DAILY_BIAS])


CLEAN_TEXT_SQL = f"SELECT post_id, created_utc, {_clean(_POST_TEXT)} AS cleaned FROM forum_posts"

POST_KEYWORD_SEARCH_SQL = f"""
SELECT post_id, community, created_utc, title, selftext FROM forum_posts
WHERE community IN {_in(COMMUNITIES)} AND {_matches_keywords(_POST_TEXT)}"""

POSTS_IN_RANGE_SQL = f"""
SELECT post_id, community, created_utc, title, selftext FROM forum_posts
WHERE created_utc >= {_epoch('2024-03-01')} AND created_utc <= {_epoch('2024-03-31')}"""

POSTS_LAST_MONTH_SQL = f"""
SELECT post_id, community, created_utc, title, selftext FROM forum_posts
WHERE created_utc > {_epoch('2025-06-30')} - 30 * 86400 AND created_utc <= {_epoch('2025-06-30')}"""

PREPARE_POSTS_SQL = f"WITH {_prepared('forum_posts')} SELECT post_id, date, post, created_at FROM prepared"

_KEYWORD_POSTS = f"""kw AS (SELECT post_id, community, created_utc, title, selftext FROM forum_posts
  WHERE community IN {_in(COMMUNITIES)} AND {_matches_keywords(_POST_TEXT)})"""

EVENT_WINDOW_JOIN_SQL = f"""
WITH {_KEYWORD_POSTS}
SELECT w.window_name, kw.post_id, kw.created_utc, kw.title, kw.selftext
FROM kw JOIN event_windows w
  ON kw.created_utc >= epoch(CAST(w.start_date AS TIMESTAMP)) AND kw.created_utc <= epoch(CAST(w.end_date AS TIMESTAMP))"""

DAILY_TEXT_SQL = f"WITH {_prepared('forum_posts')}, {_DAILY_TEXT} SELECT date, text, n_posts FROM daily_text"

TOKEN_CHUNKS_SQL = (f"WITH {_prepared('forum_posts')}, {_DAILY_TEXT}, {_CHUNKS} "
                    "SELECT date, chunk_no, chunk, n_tokens FROM chunks")

EMOTION_SCORES_SQL = (f"WITH {_prepared('forum_posts')}, {_DAILY_TEXT}, {_CHUNKS}, {_SCORES} "
                      "SELECT date, chunk_no, label, score FROM scores")

DAILY_BIAS_SQL = f"WITH {_bias_pipeline('forum_posts')} SELECT date, bias, top_emotion, top_score FROM daily_bias"

TAKEDOWN_REBUILD_SQL = f"""
WITH withdrawn AS (SELECT DISTINCT post_id FROM forum_posts
                   WHERE regexp_replace(selftext, '^[{_WS}]+|[{_WS}]+$', '', 'g') IN ('[removed]', '[deleted]')),
remaining AS (SELECT * FROM forum_posts ANTI JOIN withdrawn USING (post_id)),
old AS (WITH {_bias_pipeline('forum_posts')} SELECT date, bias FROM daily_bias),
new AS (WITH {_bias_pipeline('remaining')} SELECT date, bias FROM daily_bias),
days AS (
  SELECT CAST({_POST_TS} AS DATE) AS date, count(DISTINCT w.post_id) AS n_purged,
         count(DISTINCT CASE WHEN w.post_id IS NULL THEN p.post_id END) AS n_left
  FROM forum_posts p LEFT JOIN withdrawn w USING (post_id) GROUP BY ALL)
SELECT d.date, d.n_purged, d.n_left, old.bias AS bias_before, new.bias AS bias_after
FROM days d LEFT JOIN old USING (date) LEFT JOIN new USING (date) WHERE d.n_purged > 0"""

COMMUNITY_DAILY_BIAS_SQL = f"""
WITH prepared AS (
  SELECT post_id, community, CAST({_POST_TS} AS DATE) AS date, post, {_POST_TS} AS created_at
  FROM (SELECT *, {_clean(_POST_TEXT)} AS post FROM forum_posts) WHERE post <> ''),
texts AS (
  SELECT community, date, string_agg(post, ' ' ORDER BY created_at, post_id, post) AS text
  FROM prepared GROUP BY community, date),
toks AS (SELECT community, date, string_split(text, ' ') AS t FROM texts WHERE text <> ''),
chunks AS (
  SELECT community, date, CAST(k AS INTEGER) AS chunk_no, array_to_string(t[k * 510 + 1 : k * 510 + 510], ' ') AS chunk
  FROM toks, range(0, CAST(ceil(len(t) / 510.0) AS BIGINT)) AS r(k)),
labels AS (SELECT unnest({_list(EMOTIONS)}) AS label),
scores AS (SELECT community, date, chunk_no, label, {_h('chunk', "' || label || '")} AS score FROM chunks, labels),
n_chunks AS (SELECT community, date, count(*) AS n FROM chunks GROUP BY community, date),
means AS (SELECT s.community, s.date, label, sum(score) / n.n AS score
          FROM scores s JOIN n_chunks n USING (community, date) GROUP BY s.community, s.date, label, n.n),
top AS (SELECT community, date, label AS top_emotion, score AS top_score FROM (
          SELECT *, row_number() OVER (PARTITION BY community, date ORDER BY score DESC, label) AS rn FROM means)
        WHERE rn = 1)
SELECT t.community, t.date, CASE WHEN top_emotion IS NULL THEN 'None' ELSE {_bias('top_emotion')} END AS bias,
       top_emotion, top_score
FROM texts t LEFT JOIN top USING (community, date)"""

BIAS_STREAKS_SQL = f"""
WITH {_bias_pipeline('forum_posts')},
flagged AS (
  SELECT date, bias,
         CASE WHEN lag(bias) OVER (ORDER BY date) = bias AND lag(date) OVER (ORDER BY date) = date - 1
              THEN 0 ELSE 1 END AS new_run
  FROM daily_bias WHERE bias IS NOT NULL),
runs AS (SELECT *, sum(new_run) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS run_id FROM flagged)
SELECT date, bias, min(date) OVER r AS run_start, date - min(date) OVER r + 1 AS streak_days,
       count(*) OVER r AS run_days
FROM runs WINDOW r AS (PARTITION BY run_id)"""

COMMUNITY_DAILY_ACTIVITY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM forum_posts),
per_post AS (
  SELECT community, CAST({_POST_TS} AS DATE) AS date, post_id,
         bool_or({_matches_keywords(_POST_TEXT)}) AS matching,
         bool_and({_clean(_POST_TEXT)} = '') AS all_empty
  FROM v GROUP BY ALL)
SELECT community, date, count(*) AS n_posts, count(*) FILTER (WHERE matching) AS n_matching,
       count(*) FILTER (WHERE all_empty) AS n_empty_after_clean
FROM per_post GROUP BY community, date"""

POST_INGEST_SQL = f"""
SELECT post_id, community, {_POST_TS} AS created_at, CAST({_POST_TS} AS DATE) AS date, title, selftext
FROM (SELECT DISTINCT * FROM forum_posts)
WHERE post_id IS NOT NULL AND post_id <> '' AND created_utc IS NOT NULL AND isfinite(created_utc)
  AND title IS NOT NULL"""

POST_INGEST_STREAM_SQL = (f"WITH {_prepared('(SELECT DISTINCT * FROM forum_posts)')} "
                          "SELECT post_id, date, post, created_at FROM prepared")

# ---------------------------------------------------------------- tweets

_NAMED = "named AS (SELECT symbol, ticker, coalesce(coin_name, ticker) AS name FROM coins)"

_TERMS = f"""{_NAMED},
terms AS (
  SELECT DISTINCT symbol, term FROM (
    SELECT symbol, unnest([ticker, name, lower(name), upper(name), '#' || name, '#' || ticker,
                           '#' || name || 'Price', replace(replace(replace(name, 'O', '0'), 'I', '1'), 'E', '3')])
           AS term, 0 AS slang FROM named
    UNION ALL
    SELECT symbol, lower(name)[1 : i - 1] || lower(name)[i + 1 :] AS term, 0 FROM named,
           range(1, CASE WHEN length(name) > 1 THEN length(name) + 1 ELSE 1 END) AS r(i)
    UNION ALL
    SELECT symbol, unnest({_list(SLANG)}) AS term, 1 FROM named)
  WHERE term IS NOT NULL)"""

_TERM_KEYS = f"""own_keys AS (
  SELECT symbol, lower(regexp_replace(trim(term), '^#', '')) AS k, min(slang) AS slang FROM (
    SELECT symbol, unnest([ticker, name, lower(name), upper(name), '#' || name, '#' || ticker,
                           '#' || name || 'Price', replace(replace(replace(name, 'O', '0'), 'I', '1'), 'E', '3')])
           AS term, 0 AS slang FROM named
    UNION ALL
    SELECT symbol, lower(name)[1 : i - 1] || lower(name)[i + 1 :], 0 FROM named,
           range(1, CASE WHEN length(name) > 1 THEN length(name) + 1 ELSE 1 END) AS r(i)
    UNION ALL
    SELECT symbol, unnest({_list(SLANG)}), 1 FROM named)
  WHERE term IS NOT NULL GROUP BY ALL HAVING k <> '')"""

_SEARCH = rf"""{_NAMED},
{_TERM_KEYS},
eligible AS (SELECT DISTINCT tweet_id, text, {_utc('created_at')} AS created_at FROM tweets
             WHERE lang = 'en' AND NOT is_retweet AND tweet_id IS NOT NULL),
tok AS (SELECT DISTINCT tweet_id, lower(regexp_replace(x, '^#', '')) AS k
        FROM eligible, unnest(regexp_split_to_array(text, '[^\p{{L}}\p{{Nd}}#]+')) AS u(x)),
hits AS (SELECT o.symbol, tok.tweet_id, min(o.slang) AS slang_only FROM tok JOIN own_keys o USING (k)
         GROUP BY ALL),
searched AS (SELECT h.symbol, e.tweet_id, e.text, e.created_at, h.slang_only
             FROM hits h JOIN eligible e USING (tweet_id))"""

_SENTIMENT = f"""CASE WHEN {_h('text', 'BEARISH')} >= {_h('text', 'BULLISH')} AND {_h('text', 'BEARISH')} >= {_h('text', 'NEUTRAL')}
       THEN 'BEARISH'
     WHEN {_h('text', 'BULLISH')} >= {_h('text', 'NEUTRAL')} THEN 'BULLISH' ELSE 'NEUTRAL' END"""
_SENTIMENT_SCORE = f"greatest({_h('text', 'BEARISH')}, {_h('text', 'BULLISH')}, {_h('text', 'NEUTRAL')})"

_RANGED = f"""ranged AS (
  SELECT symbol, tweet_id, text, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, tweet_id DESC) AS rn
    FROM searched WHERE created_at >= TIMESTAMP '2025-06-01' AND created_at < TIMESTAMP '2025-06-08')
  WHERE rn <= 100)"""

COIN_SEARCH_TERMS_SQL = f"WITH {_TERMS} SELECT symbol, term FROM terms"

COIN_SEARCH_QUERY_SQL = f"""
WITH {_TERMS}
SELECT symbol, '(' || string_agg(term, ' OR ' ORDER BY term COLLATE C) || ') -is:retweet lang:en' AS query
FROM terms GROUP BY symbol"""

TWEET_SEARCH_SQL = f"WITH {_SEARCH} SELECT symbol, tweet_id, text, created_at FROM searched"

NEWEST_TWEETS_SQL = f"""
WITH {_SEARCH}
SELECT symbol, tweet_id, created_at, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, tweet_id DESC) AS rn FROM searched)
WHERE rn <= 100"""

TWEET_TIME_MODES_SQL = f"WITH {_SEARCH}, {_RANGED} SELECT symbol, tweet_id, text, created_at FROM ranged"

TWEET_SENTIMENT_SQL = f"""
WITH {_SEARCH}
SELECT symbol, tweet_id, text, {_SENTIMENT} AS label, {_SENTIMENT_SCORE} AS score, created_at FROM searched"""

DAILY_TWEET_SENTIMENT_SQL = f"""
WITH {_SEARCH},
scored AS (SELECT symbol, created_at, {_SENTIMENT} AS label, {_SENTIMENT_SCORE} AS score FROM searched)
SELECT symbol, CAST(created_at AS DATE) AS date, avg(score) AS twitter_sentiment_score,
       avg(0.5 + CASE label WHEN 'BULLISH' THEN 1 WHEN 'BEARISH' THEN -1 ELSE 0 END * score / 2) AS signed_score,
       count(*) AS n_tweets
FROM scored GROUP BY ALL"""

ANALYZED_TWEETS_SQL = f"""
WITH {_SEARCH}, {_RANGED}
SELECT symbol, tweet_id, text, {_SENTIMENT} AS label, {_SENTIMENT_SCORE} AS score, created_at FROM ranged"""

COIN_MENTION_COUNTS_SQL = f"""
WITH {_SEARCH}
SELECT symbol, CAST(created_at AS DATE) AS date, count(*) AS n_tweets,
       count(*) FILTER (WHERE slang_only = 1) AS n_slang_only
FROM searched GROUP BY ALL"""

TWEET_INGEST_SQL = f"""
SELECT tweet_id, text, created_at, lang, is_retweet, CAST(created_at AS DATE) AS date FROM (
  SELECT tweet_id, text, {_utc('created_at')} AS created_at, lang, is_retweet,
         row_number() OVER (PARTITION BY tweet_id ORDER BY created_at DESC, text DESC, lang DESC) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL)
WHERE rn = 1"""

TWEET_SENTIMENT_STREAM_SQL = f"""
WITH {_SEARCH},
scored AS (SELECT symbol, created_at, {_SENTIMENT_SCORE} AS score FROM searched)
SELECT symbol, CAST(created_at AS DATE) AS date, avg(score) AS twitter_sentiment_score, count(*) AS n_tweets
FROM scored GROUP BY ALL"""

# ---------------------------------------------------------------- candles and trades


def _num(i: int) -> str:
    text = f"trim(json_extract_string(pj, '$[{i}]'))"
    v = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) AND regexp_full_match({text}, '[-+.0-9eE]+') THEN {v} END"


_DECODED = f"""guarded AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM raw_candles),
decoded AS (
  SELECT symbol, timeframe, {_utc('fetched_at')} AS fetched_at, payload, pj,
         coalesce(json_type(pj) = 'ARRAY' AND json_array_length(pj) = 6
                  AND {_num(0)} BETWEEN -62135596800000 AND 253402300799999 AND {_num(0)} = floor({_num(0)}), false) AS valid
  FROM guarded),
values_ AS (
  SELECT symbol, timeframe, fetched_at, payload, pj, valid,
         CASE WHEN valid THEN CAST({_num(0)} AS BIGINT) END AS timestamp,
         CASE WHEN valid THEN {_num(1)} END AS open, CASE WHEN valid THEN {_num(2)} END AS high,
         CASE WHEN valid THEN {_num(3)} END AS low, CASE WHEN valid THEN {_num(4)} END AS close,
         CASE WHEN valid THEN {_num(5)} END AS volume
  FROM decoded)"""

_CANDLES = f"""{_DECODED},
candles AS (
  SELECT symbol, timeframe, timestamp, make_timestamp(timestamp * 1000) AS datetime,
         open, high, low, close, volume, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, timestamp
                                 ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM values_ WHERE valid)
  WHERE rn = 1),
prices AS (
  SELECT symbol, CAST(datetime AS DATE) AS date, close AS price, volume FROM candles
  WHERE timeframe = '1d' AND close IS NOT NULL AND volume IS NOT NULL)"""

CANDLE_DECODE_SQL = f"""
WITH {_DECODED}
SELECT symbol, timeframe, fetched_at, valid, timestamp, make_timestamp(timestamp * 1000) AS datetime,
       open, high, low, close, volume FROM values_"""

CANDLE_INGEST_SQL = f"WITH {_CANDLES} SELECT * FROM candles"

PRICE_VOLUME_SQL = f"""
WITH {_CANDLES}
SELECT symbol, date, price, volume FROM prices WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'"""

DAILY_PRICE_FILL_SQL = f"""
WITH {_CANDLES},
fit AS (SELECT *, CAST(datetime AS DATE) AS date FROM candles
        WHERE timeframe IN ('1d', '4h') AND close IS NOT NULL AND volume IS NOT NULL),
whole AS (SELECT symbol, date, arg_max(close, datetime) AS price, arg_max(volume, datetime) AS volume
          FROM fit WHERE timeframe = '1d' GROUP BY ALL)
SELECT symbol, date, price, volume, '1d' AS timeframe, 1 AS n_candles FROM whole
UNION ALL
SELECT symbol, date, arg_max(close, datetime), sum(volume), '4h', CAST(count(*) AS INTEGER)
FROM fit ANTI JOIN whole USING (symbol, date) GROUP BY symbol, date"""

CANDLE_REFETCH_LIST_SQL = f"""
WITH {_CANDLES},
stored AS (SELECT *, CASE timeframe WHEN '1d' THEN 86400000 WHEN '4h' THEN 14400000 END AS step FROM candles),
spans AS (SELECT symbol, timeframe, step, min(timestamp) AS lo, max(timestamp) AS hi FROM stored
          WHERE step IS NOT NULL GROUP BY ALL),
grid AS (SELECT symbol, timeframe, step, k * step AS timestamp
         FROM spans, range(CAST(ceil(lo / step) AS BIGINT), CAST(floor(hi / step) AS BIGINT) + 1) AS r(k)),
again AS (
  SELECT g.*, s.symbol IS NULL AS absent, g.timestamp // g.step - row_number() OVER (
           PARTITION BY g.symbol, g.timeframe ORDER BY g.timestamp) AS run
  FROM grid g LEFT JOIN stored s USING (symbol, timeframe, timestamp)
  WHERE s.close IS NULL OR s.volume IS NULL OR epoch_ms(s.fetched_at) < g.timestamp + g.step)
SELECT symbol, timeframe, min(timestamp) AS since, max(timestamp) AS until, count(*) AS n_candles,
       count(*) FILTER (WHERE absent) AS n_absent
FROM again GROUP BY symbol, timeframe, run"""

LATEST_TICKER_SQL = f"""
WITH {_CANDLES}
SELECT symbol, datetime, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) AS rn FROM candles
  WHERE timeframe = '1d' AND datetime <= TIMESTAMP '2025-03-15 00:00:00')
WHERE rn = 1"""

CANDLE_SLICE_SQL = f"""
WITH {_CANDLES}
SELECT symbol, datetime, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS rn FROM candles
  WHERE timeframe = '4h' AND datetime >= TIMESTAMP '2025-01-01 00:00:00')
WHERE rn <= 100"""

_TRADES = f"""one AS (
  SELECT trade_id, symbol, {_utc('ts')} AS ts, price, qty, side, {_utc('received_at')} AS received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at, price NULLS FIRST) AS rn FROM trades)
  WHERE rn = 1),
valid_trades AS (
  SELECT *, CAST(ts AS DATE) AS date FROM one
  WHERE price IS NOT NULL AND qty IS NOT NULL AND isfinite(price) AND isfinite(qty) AND price > 0 AND qty > 0)"""

TRADE_INGEST_SQL = f"WITH {_TRADES} SELECT trade_id, symbol, ts, price, qty, side, received_at, date FROM valid_trades"

OHLCV_RESAMPLE_SQL = f"""
WITH {_TRADES}
SELECT symbol, CAST(epoch_ms(b) AS BIGINT) AS timestamp, b AS datetime,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, sum(qty) AS volume, count(*) AS n_trades
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS b FROM valid_trades) GROUP BY symbol, b"""

CANDLE_TRADE_CHECK_SQL = f"""
WITH {_CANDLES}, {_TRADES},
daily AS (
  SELECT symbol, CAST(datetime AS DATE) AS date, low, high, volume FROM candles WHERE timeframe = '1d'
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(datetime AS DATE) ORDER BY datetime DESC) = 1),
days AS (
  SELECT t.symbol, t.date, count(*) AS n_trades, sum(t.qty) AS traded, any_value(d.low) AS low, any_value(d.high) AS high,
         any_value(d.volume) AS volume, count(*) FILTER (WHERE t.price < d.low OR t.price > d.high) AS n
  FROM valid_trades t LEFT JOIN daily d USING (symbol, date) GROUP BY ALL),
told AS (SELECT * EXCLUDE (n), CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN n END AS n_outside FROM days)
SELECT symbol, date, n_trades, traded, low, high, volume, n_outside,
       CASE WHEN n_outside > 0 OR traded > volume THEN false WHEN n_outside = 0 AND traded <= volume THEN true END AS agrees
FROM told"""

TRADE_CANDLES_STREAM_SQL = """
WITH counted AS (
  SELECT DISTINCT trade_id, symbol, timezone('UTC', ts) AS ts, price, qty FROM trades
  WHERE price > 0 AND qty > 0 AND isfinite(price) AND isfinite(qty)
    AND received_at - ts <= INTERVAL 10 MINUTE)
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts) AS datetime,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, sum(qty) AS volume, count(*) AS n_trades
FROM counted GROUP BY ALL"""

DAILY_RETURNS_SQL = f"""
WITH {_CANDLES},
lagged AS (SELECT symbol, date, price, lag(price) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM prices),
ret AS (SELECT symbol, date, price, CASE WHEN prev > 0 THEN price / prev - 1 END AS daily_return FROM lagged)
SELECT symbol, date, price, daily_return,
       CASE WHEN count(daily_return) OVER w = 7 THEN stddev_samp(daily_return) OVER w END AS volatility_7d
FROM ret WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

SENTIMENT_PRICE_LAG_SQL = f"""
WITH {_SEARCH}, {_CANDLES},
scored AS (SELECT symbol, created_at, {_SENTIMENT} AS label, {_SENTIMENT_SCORE} AS score FROM searched),
daily AS (
  SELECT symbol, CAST(created_at AS DATE) AS date,
         avg(0.5 + CASE label WHEN 'BULLISH' THEN 1 WHEN 'BEARISH' THEN -1 ELSE 0 END * score / 2) AS signed_score,
         count(*) AS n_tweets
  FROM scored GROUP BY ALL),
nxt AS (
  SELECT a.symbol, a.date, b.price / a.price - 1 AS next_day_return
  FROM prices a JOIN prices b ON a.symbol = b.symbol AND b.date = a.date + 1 WHERE a.price > 0),
pairs AS (SELECT d.symbol, d.date, d.signed_score, d.n_tweets, n.next_day_return
          FROM daily d JOIN nxt n USING (symbol, date))
SELECT symbol, date, signed_score, n_tweets, next_day_return, count(*) OVER w AS n_pairs,
       CASE WHEN count(*) OVER w >= 10 AND stddev_samp(signed_score) OVER w > 0
                 AND stddev_samp(next_day_return) OVER w > 0
            THEN corr(signed_score, next_day_return) OVER w END AS correlation
FROM pairs
WINDOW w AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

BIAS_FORWARD_RETURNS_SQL = f"""
WITH {_bias_pipeline('forum_posts')}, {_CANDLES},
fwd AS (
  SELECT p.symbol, p.date, b.bias,
         CASE WHEN p.price > 0 THEN p1.price / p.price - 1 END AS r1,
         CASE WHEN p.price > 0 THEN p3.price / p.price - 1 END AS r3
  FROM prices p JOIN daily_bias b ON b.date = p.date AND b.bias IS NOT NULL
  LEFT JOIN prices p1 ON p1.symbol = p.symbol AND p1.date = p.date + 1
  LEFT JOIN prices p3 ON p3.symbol = p.symbol AND p3.date = p.date + 3)
SELECT bias, symbol, count(*) AS n_days,
       count(r1) AS n_1d, avg(r1) AS mean_return_1d, avg(CASE WHEN r1 > 0 THEN 1.0 WHEN r1 <= 0 THEN 0.0 END) AS up_share_1d,
       count(r3) AS n_3d, avg(r3) AS mean_return_3d, avg(CASE WHEN r3 > 0 THEN 1.0 WHEN r3 <= 0 THEN 0.0 END) AS up_share_3d
FROM fwd GROUP BY bias, symbol"""

SYMBOL_FORMS_SQL = "SELECT symbol, split_part(symbol, '/', 1) AS base, replace(symbol, '/', '') AS exchange_symbol FROM coins"

TWEET_PRICE_REACTION_SQL = f"""
WITH {_SEARCH}, {_TRADES},
tagged AS (SELECT symbol, tweet_id, created_at, {_SENTIMENT} AS label FROM searched WHERE slang_only = 0),
around AS (
  SELECT t.symbol, t.tweet_id, t.label, h.h AS horizon_hours,
         arg_max(v.price, (v.ts, v.trade_id)) FILTER (WHERE v.ts <= t.created_at) AS before,
         arg_max(v.price, (v.ts, v.trade_id)) FILTER (WHERE v.ts > t.created_at) AS after
  FROM tagged t, (VALUES (1), (6), (24)) AS h(h), valid_trades v
  WHERE v.symbol = t.symbol AND v.ts BETWEEN t.created_at - to_hours(h.h) AND t.created_at + to_hours(h.h)
  GROUP BY ALL)
SELECT symbol, label, horizon_hours, count(*) AS n_tweets, avg(after / before - 1) AS mean_return,
       avg(CASE WHEN after > before THEN 1.0 ELSE 0.0 END) AS share_up
FROM around WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL"""

PUMP_WATCH_SQL = f"""
WITH {_SEARCH}, {_CANDLES},
named_days AS (SELECT symbol, CAST(created_at AS DATE) AS date, count(*) AS n FROM searched WHERE slang_only = 0 GROUP BY ALL),
days AS (
  SELECT p.*, coalesce(n.n, 0) AS mentions,
         (SELECT coalesce(sum(x.n), 0) FROM named_days x
          WHERE x.symbol = p.symbol AND x.date BETWEEN p.date - 30 AND p.date - 1) AS mentions_30d,
         (SELECT avg(x.volume) FROM prices x
          WHERE x.symbol = p.symbol AND x.date BETWEEN p.date - 30 AND p.date - 1) AS usual
  FROM prices p LEFT JOIN named_days n USING (symbol, date))
SELECT d.symbol, d.date, d.mentions, CAST(d.mentions_30d AS BIGINT) AS mentions_30d, d.volume / d.usual AS volume_ratio,
       CASE WHEN y.price <> 0 THEN d.price / y.price - 1 END AS return_1d,
       CASE WHEN d.price <> 0 THEN w.price / d.price - 1 END AS return_7d
FROM days d LEFT JOIN prices y ON y.symbol = d.symbol AND y.date = d.date - 1
LEFT JOIN prices w ON w.symbol = d.symbol AND w.date = d.date + 7
WHERE d.mentions >= 2 AND 10 * d.mentions >= d.mentions_30d AND d.usual <> 0 AND d.volume / d.usual >= 2"""

EVENT_VOCABULARY_SQL = f"""
WITH versions AS (
  SELECT row_number() OVER () AS id, created_utc, list_distinct(string_split(post, ' ')) AS words
  FROM (SELECT created_utc, {_clean(_POST_TEXT)} AS post FROM (SELECT DISTINCT * FROM forum_posts)) WHERE post <> ''),
inside AS (
  SELECT w.window_name, v.words FROM versions v JOIN event_windows w
    ON v.created_utc >= epoch(CAST(w.start_date AS TIMESTAMP)) AND v.created_utc <= epoch(CAST(w.end_date AS TIMESTAMP))),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM versions),
sizes AS (SELECT window_name, CAST(count(*) AS DOUBLE) AS n_window FROM inside GROUP BY ALL),
used AS (SELECT word, count(*) AS n_word FROM (SELECT unnest(words) AS word FROM versions) GROUP BY ALL),
counts AS (
  SELECT window_name, word, a, n_word - a AS b, n_window - a AS c, n - n_window - n_word + a AS d, n, n_window, n_word
  FROM (SELECT window_name, word, count(*) AS a FROM (SELECT window_name, unnest(words) AS word FROM inside) GROUP BY ALL)
  JOIN used USING (word) JOIN sizes USING (window_name), total),
scored AS (
  SELECT window_name, word, a, b,
         2 * (a * ln(a * n / (n_word * n_window)) + CASE WHEN b > 0 THEN b * ln(b * n / (n_word * (n - n_window))) ELSE 0 END
              + CASE WHEN c > 0 THEN c * ln(c * n / ((n - n_word) * n_window)) ELSE 0 END
              + CASE WHEN d > 0 THEN d * ln(d * n / ((n - n_word) * (n - n_window))) ELSE 0 END) AS score
  FROM counts WHERE n > n_window AND a * (n - n_window) > b * n_window)
SELECT window_name, CAST(rank AS INTEGER) AS rank, word, a AS n_inside, b AS n_outside, score
FROM (SELECT *, row_number() OVER (PARTITION BY window_name ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 20"""

# ---------------------------------------------------------------- bias archive and replies

BIAS_ARCHIVE_READ_SQL = "SELECT date, bias FROM bias_archive"

DATE_BOUNDS_SQL = 'SELECT min(date) AS "start", max(date) AS "end", count(DISTINCT date) AS n_days FROM bias_archive'

PRICE_BIAS_JOIN_SQL = f"""
WITH {_CANDLES},
bias AS (SELECT DISTINCT date, bias FROM bias_archive WHERE bias IS NOT NULL AND date IS NOT NULL)
SELECT p.symbol, p.date, b.bias, p.price, p.volume FROM prices p JOIN bias b USING (date)"""

_USABLE = """parsed AS (
  SELECT *, coalesce(status = 200 AND json_valid(reply) AND json_type(reply) = 'ARRAY'
           AND json_type(reply, '$[0]') = 'ARRAY' AND json_array_length(reply, '$[0]') > 0
           AND list_bool_and(list_transform(CAST(json_extract(reply, '$[0][*]') AS JSON[]),
                 lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.label') = 'VARCHAR'
                           AND json_type(e, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT'))), false) AS usable
  FROM emotion_replies)"""

_LABELS = f"""{_USABLE},
items AS (
  SELECT request_id, run_id, day, chunk_no, i,
         json_extract_string(reply, '$[0][' || (i - 1) || '].label') AS label,
         CAST(json_extract(reply, '$[0][' || (i - 1) || '].score') AS DOUBLE) AS score
  FROM parsed, range(1, CAST(json_array_length(reply, '$[0]') AS BIGINT) + 1) AS r(i) WHERE usable),
label_scores AS (
  SELECT request_id, run_id, day, chunk_no, label, score FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, label ORDER BY i DESC) AS rn FROM items)
  WHERE rn = 1)"""

_LATEST = f"""{_LABELS},
latest AS (
  SELECT run_id, day, chunk_no,
         max_by(CASE WHEN usable THEN request_id END, CASE WHEN usable THEN (requested_at, request_id) END)
           AS request_id,
         bool_or(usable) AS scored, count(*) AS attempts,
         arg_max(status, (requested_at, request_id)) AS last_status
  FROM parsed GROUP BY run_id, day, chunk_no),
counted AS (
  SELECT l.run_id, l.day, l.chunk_no, s.label, s.score FROM latest l
  JOIN label_scores s ON s.request_id = l.request_id),
scored_chunks AS (SELECT run_id, day, count(*) FILTER (WHERE scored) AS n FROM latest GROUP BY ALL),
reply_means AS (
  SELECT c.run_id, c.day, c.label, sum(c.score) / n.n AS score FROM counted c JOIN scored_chunks n USING (run_id, day)
  GROUP BY c.run_id, c.day, c.label, n.n),
reply_top AS (
  SELECT run_id, day, label AS top_emotion, score AS top_score FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, day ORDER BY score DESC, label COLLATE C) AS rn
    FROM reply_means) WHERE rn = 1),
reply_bias AS (
  SELECT n.run_id, n.day, CASE WHEN t.top_emotion IS NULL THEN 'None' ELSE {_bias('t.top_emotion')} END AS bias,
         t.top_emotion, t.top_score, n.n AS scored_chunks
  FROM scored_chunks n LEFT JOIN reply_top t USING (run_id, day))"""

EMOTION_REPLY_PARSE_SQL = f"WITH {_LABELS} SELECT * FROM label_scores"

EMOTION_REPLY_LATEST_SQL = f"WITH {_LATEST} SELECT run_id, day, chunk_no, request_id, scored, attempts, last_status FROM latest"

DAILY_EMOTION_MEAN_SQL = f"WITH {_LATEST} SELECT run_id, day, label, score FROM reply_means"

TOP_EMOTION_SQL = f"WITH {_LATEST} SELECT run_id, day, top_emotion, top_score FROM reply_top"

EMOTION_TO_BIAS_SQL = f"WITH {_LATEST} SELECT run_id, day, top_emotion, {_bias('top_emotion')} AS bias FROM reply_top"

DAILY_BIAS_FROM_REPLIES_SQL = f"WITH {_LATEST} SELECT * FROM reply_bias"

BIAS_ROBUSTNESS_SQL = f"""
WITH {_LATEST},
kept AS (
  SELECT o.run_id, o.day, o.chunk_no AS out, s.label, sum(s.score) AS total
  FROM latest o JOIN counted s ON s.run_id = o.run_id AND s.day = o.day AND s.chunk_no <> o.chunk_no WHERE o.scored GROUP BY ALL),
without AS (
  SELECT run_id, day, out, {_bias('label')} AS bias FROM kept
  QUALIFY row_number() OVER (PARTITION BY run_id, day, out ORDER BY round(total, 12) DESC, label COLLATE C) = 1),
deciding AS (
  SELECT o.run_id, o.day, count(*) AS n FROM latest o JOIN reply_bias b USING (run_id, day)
  LEFT JOIN without w ON w.run_id = o.run_id AND w.day = o.day AND w.out = o.chunk_no
  WHERE o.scored AND coalesce(w.bias, 'None') <> b.bias GROUP BY ALL)
SELECT b.run_id, b.day, b.bias, b.scored_chunks, coalesce(d.n, 0) AS n_deciding,
       b.top_score - (SELECT max(m.score) FROM reply_means m
                      WHERE m.run_id = b.run_id AND m.day = b.day AND {_bias('m.label')} <> b.bias) AS lead
FROM reply_bias b LEFT JOIN deciding d USING (run_id, day) WHERE b.scored_chunks > 0"""

UNION_BATCHES_SQL = f"""
WITH {_LATEST}
SELECT date, bias FROM bias_archive UNION ALL SELECT day AS date, bias FROM reply_bias"""

BIAS_ARCHIVE_APPEND_SQL = f"""
WITH {_LATEST},
batch AS (SELECT day AS date, bias FROM reply_bias WHERE run_id = (SELECT min(run_id) FROM emotion_replies))
SELECT date, bias FROM bias_archive
UNION ALL
SELECT date, bias FROM batch WHERE date NOT IN (SELECT date FROM bias_archive WHERE date IS NOT NULL)"""

EVENT_HISTORY_BUILD_SQL = f"""
WITH {_KEYWORD_POSTS},
in_windows AS (
  SELECT DISTINCT kw.post_id, kw.community, kw.created_utc, kw.title, kw.selftext FROM kw JOIN event_windows w
    ON kw.created_utc >= epoch(CAST(w.start_date AS TIMESTAMP)) AND kw.created_utc <= epoch(CAST(w.end_date AS TIMESTAMP))
  WHERE CAST({_POST_TS} AS DATE) NOT IN (SELECT date FROM bias_archive WHERE date IS NOT NULL)),
{_bias_pipeline('in_windows')},
archive AS (SELECT date, bias FROM bias_archive UNION ALL SELECT date, bias FROM daily_bias),
{_CANDLES},
bias AS (SELECT DISTINCT date, bias FROM archive WHERE bias IS NOT NULL AND date IS NOT NULL)
SELECT p.symbol, p.date, b.bias, p.price, p.volume FROM prices p JOIN bias b USING (date)"""

# ---------------------------------------------------------------- features

_CURRENT = f"""{_CANDLES},
june_posts AS (SELECT * FROM forum_posts
               WHERE created_utc >= {_epoch('2025-06-01')} AND created_utc < {_epoch('2025-07-01')}),
{_bias_pipeline('june_posts')},
cur AS (SELECT p.symbol, p.date, b.bias, p.price, p.volume FROM prices p JOIN daily_bias b USING (date)
        WHERE p.date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
hist AS (SELECT p.symbol, p.date, b.bias, p.price, p.volume FROM prices p
         JOIN (SELECT DISTINCT date, bias FROM bias_archive WHERE bias IS NOT NULL AND date IS NOT NULL) b USING (date)),
st AS (SELECT symbol, list_sort(list_distinct(list(bias))) AS slots,
              min(price) AS p_min, CASE WHEN max(price) = min(price) THEN 1.0 ELSE max(price) - min(price) END AS p_rng,
              min(volume) AS v_min, CASE WHEN max(volume) = min(volume) THEN 1.0 ELSE max(volume) - min(volume) END AS v_rng
       FROM hist GROUP BY symbol),
scaled_cur AS (
  SELECT c.*, (c.price - st.p_min) / st.p_rng AS pc, (c.volume - st.v_min) / st.v_rng AS vc,
         CASE WHEN list_contains(st.slots, c.bias) THEN 1.0 ELSE 0.0 END AS known
  FROM cur c JOIN st USING (symbol)),
scaled_hist AS (
  SELECT h.symbol, h.bias, (h.price - st.p_min) / st.p_rng AS ph, (h.volume - st.v_min) / st.v_rng AS vh
  FROM hist h JOIN st USING (symbol)),
similar_days AS (
  SELECT c.symbol, c.date, c.bias, c.price, c.volume,
         CASE WHEN sqrt(c.known + c.pc * c.pc + c.vc * c.vc) = 0 THEN 0.0 ELSE
           max(((CASE WHEN c.bias = h.bias THEN 1.0 ELSE 0.0 END) + c.pc * h.ph + c.vc * h.vh)
               / (sqrt(c.known + c.pc * c.pc + c.vc * c.vc) * sqrt(1 + h.ph * h.ph + h.vh * h.vh))) END
           AS similarity_score
  FROM scaled_cur c JOIN scaled_hist h USING (symbol)
  GROUP BY c.symbol, c.date, c.bias, c.price, c.volume, c.known, c.pc, c.vc),
ruled AS (
  SELECT *, pulse_ AS emotional_pulse_score,
         CASE WHEN irr >= 0.75 AND pulse_ >= 0.6 AND bias IN ('FOMO', 'Herding') THEN 'SELL / Take Profit'
              WHEN irr >= 0.65 AND pulse_ >= 0.5 AND bias IN ('Loss Aversion', 'Revenge Trading') THEN 'BUY / Accumulate'
              ELSE 'No action' END AS contrarian_suggestion,
         CASE WHEN irr >= 0.8 THEN 'High' WHEN irr >= 0.5 THEN 'Medium' ELSE 'Low' END AS risk_adjustment_level
  FROM (SELECT *, similarity_score * irr AS pulse_ FROM (
          SELECT *, CASE bias WHEN 'FOMO' THEN 0.9 WHEN 'Herding' THEN 0.85 WHEN 'Revenge Trading' THEN 0.8
                              WHEN 'Loss Aversion' THEN 0.7 ELSE 0.0 END AS irr FROM similar_days)))"""

_SENTIMENT_DAYS = f"""{_SEARCH}, {_RANGED},
day_sentiment AS (
  SELECT symbol, CAST(created_at AS DATE) AS date, avg({_SENTIMENT_SCORE}) AS s FROM ranged GROUP BY ALL)"""

ONE_HOT_BIAS_SQL = f"""
WITH {_CURRENT}
SELECT c.symbol, c.date, c.bias, list_transform(st.slots, lambda s: CASE WHEN s = c.bias THEN 1.0 ELSE 0.0 END)
       AS bias_vector
FROM cur c JOIN st USING (symbol)"""

MIN_MAX_SCALE_SQL = f"WITH {_CURRENT} SELECT symbol, date, price, volume, pc AS scaled_price, vc AS scaled_volume FROM scaled_cur"

HISTORY_SIMILARITY_SQL = f"WITH {_CURRENT} SELECT symbol, date, bias, price, volume, similarity_score FROM similar_days"

EVENT_ANALOGS_SQL = f"""
WITH {_CURRENT},
dated AS (
  SELECT h.symbol, h.date, h.bias, (h.price - st.p_min) / st.p_rng AS ph, (h.volume - st.v_min) / st.v_rng AS vh
  FROM hist h JOIN st USING (symbol)),
compared AS (
  SELECT c.symbol, c.date, h.date AS past_date, h.bias AS past_bias,
         CASE WHEN c.known = 0 AND c.pc = 0 AND c.vc = 0 THEN 0.0 ELSE
           (CAST(c.bias = h.bias AS INTEGER) + c.pc * h.ph + c.vc * h.vh)
           / (sqrt(c.known + c.pc * c.pc + c.vc * c.vc) * sqrt(1 + h.ph * h.ph + h.vh * h.vh)) END AS similarity
  FROM scaled_cur c JOIN dated h USING (symbol)
  QUALIFY row_number() OVER (PARTITION BY c.symbol, c.date, h.date ORDER BY similarity DESC, h.bias COLLATE C) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY similarity DESC, past_date DESC) AS rank FROM compared)
SELECT r.symbol, r.date, r.rank, r.similarity, r.past_date, r.past_bias,
       coalesce((SELECT list(w.window_name ORDER BY w.window_name COLLATE C) FROM event_windows w
                 WHERE r.past_date BETWEEN w.start_date AND w.end_date), []) AS window_names,
       CASE WHEN p.price <> 0 THEN a.price / p.price - 1 END AS return_7d,
       CASE WHEN p.price <> 0 THEN b.price / p.price - 1 END AS return_30d
FROM ranked r JOIN prices p ON p.symbol = r.symbol AND p.date = r.past_date
LEFT JOIN prices a ON a.symbol = r.symbol AND a.date = r.past_date + 7
LEFT JOIN prices b ON b.symbol = r.symbol AND b.date = r.past_date + 30
WHERE r.rank <= 5"""

BIAS_RULES_SQL = f"""
WITH {_CURRENT}
SELECT symbol, date, bias, similarity_score, irr AS irrationality_index, emotional_pulse_score,
       contrarian_suggestion, risk_adjustment_level FROM ruled"""

CONTRARIAN_DAYS_SQL = f"""
WITH {_CURRENT}
SELECT symbol, date, bias, similarity_score, emotional_pulse_score, contrarian_suggestion, risk_adjustment_level
FROM ruled WHERE contrarian_suggestion <> 'No action'"""

SENTIMENT_LEFT_JOIN_SQL = f"""
WITH {_CURRENT}, {_SENTIMENT_DAYS}
SELECT c.symbol, c.date, c.bias, c.price, c.volume, coalesce(d.s, 0.5) AS twitter_sentiment_score
FROM cur c LEFT JOIN day_sentiment d USING (symbol, date)"""

_FEATURES = f"""{_CURRENT}, {_SENTIMENT_DAYS},
features AS (
  SELECT r.symbol, r.date, r.bias, r.price, r.volume, coalesce(d.s, 0.5) AS twitter_sentiment_score,
         r.similarity_score, r.irr AS irrationality_index, r.emotional_pulse_score, r.contrarian_suggestion,
         r.risk_adjustment_level
  FROM ruled r LEFT JOIN day_sentiment d USING (symbol, date))"""

BEHAVIOR_FEATURES_SQL = f"WITH {_FEATURES} SELECT * FROM features"

_FEATURE_NAMES = ("price", "volume", "similarity_score", "irrationality_index", "emotional_pulse_score",
                  "twitter_sentiment_score")


def _z(c: str) -> str:
    sd = f"stddev_pop({c}) OVER w"
    mu = f"avg({c}) OVER w"
    return f"({c} - {mu}) / (CASE WHEN {sd} = 0 OR {sd} < abs({mu}) * 1e-12 THEN 1.0 ELSE {sd} END)"


STANDARDIZE_SQL = f"""
WITH {_FEATURES}
SELECT symbol, date, [{', '.join(_z(c) for c in _FEATURE_NAMES)}] AS features
FROM features WINDOW w AS (PARTITION BY symbol)"""

SIGNAL_DAY_SQL = f"""
WITH {_FEATURES}
SELECT symbol, date, bias, contrarian_suggestion FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM features) WHERE rn = 1"""


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {name[:-4].lower(): sql.strip() for name, sql in globals().items()
            if name.endswith("_SQL") and name.isupper() and isinstance(sql, str)}
