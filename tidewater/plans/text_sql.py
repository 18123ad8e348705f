"""Reference SQL (DuckDB dialect) for the text jobs in ``tidewater.plans.text_jobs``.

Tokens are cut with the same rules as the Spark tokenizers, restated with
DuckDB's regex functions; running values use one global window per word.
"""

# Delimited tokens of every line: line_id, pos, token, channel, arrived_at, t (epoch ms).
_TOKENS = r"""
cut AS (
  SELECT line_id, channel, arrived_at, (epoch_us(arrived_at) // 1000) AS t,
         CASE WHEN value <> '' AND regexp_full_match(value, '[,:+() \t\n\v\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(value, '[,:+() \t\n\v\f\r]+$', ''), '[,:+() \t\n\v\f\r]')
         END AS toks
  FROM text_lines
),
tokens AS (
  SELECT line_id, channel, arrived_at, t, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token
  FROM cut
)"""

# Normalized words: line_id, pos, word, arrived_at.
_WORDS = r"""
pieces AS (
  SELECT line_id, arrived_at,
         list_filter(
           list_transform(
             list_filter(string_split_regex(value, '[ \t\n\v\f\r]+'),
                         lambda p: p <> '' AND NOT regexp_matches(p, '[.,]|’s')),
             lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda p: p <> '') AS ws
  FROM text_lines
),
words AS (
  SELECT line_id, arrived_at, CAST(unnest(range(len(ws))) AS INTEGER) AS pos,
         unnest(list_transform(ws, lambda p: CASE WHEN p = 'I' THEN p ELSE lower(p) END)) AS word
  FROM pieces
)"""

TEXT_FILE_SCAN_SQL = "SELECT line_id, value FROM text_lines"

TOKENIZE_DELIMITED_SQL = f"WITH {_TOKENS} SELECT line_id, pos, token FROM tokens"

TOKENIZE_NORMALIZED_SQL = f"WITH {_WORDS} SELECT line_id, pos, word FROM words"

WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT token AS word, count(*) AS cnt FROM tokens GROUP BY token"

_FILTERED_COUNTS = f"""{_TOKENS},
counts AS (
  SELECT token AS word, count(*) AS cnt FROM tokens
  WHERE token <> '' AND NOT regexp_matches(token, '^[0-9]')
  GROUP BY token
)"""

BATCH_WORD_COUNT_SQL = f"WITH {_FILTERED_COUNTS} SELECT word, cnt FROM counts"

BATCH_TOKEN_REPORT_SQL = f"""
WITH {_FILTERED_COUNTS},
first3 AS (SELECT * FROM counts ORDER BY word LIMIT 3)
SELECT string_agg(word, '' ORDER BY word) AS word, sum(cnt) AS cnt FROM first3 HAVING count(*) > 0
"""

GLOBAL_REDUCE_WORDS_SQL = f"""
WITH {_FILTERED_COUNTS}
SELECT string_agg(word, '' ORDER BY word) AS word, sum(cnt) AS cnt FROM counts HAVING count(*) > 0
"""

FIRST_SEEN_FLAGS_SQL = f"""
WITH {_TOKENS}
SELECT line_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY arrived_at, line_id, pos) = 1 AS is_first
FROM tokens
"""

FILE_WORD_RUNNING_REDUCE_SQL = f"""
WITH {_WORDS}
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS cnt
FROM words
"""

FILE_WORD_RUNNING_COUNT_SQL = f"""
WITH {_WORDS},
counted AS (
  SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS cnt
  FROM words
)
SELECT line_id, pos, word, cnt, '{{ Word: "' || word || '", Cnt:' || cnt || '}}' AS rendered
FROM counted WHERE word <> 'cool'
"""

RUNNING_REDUCE_CONCAT_SQL = f"""
WITH {_TOKENS},
counted AS (
  SELECT line_id, pos, token, row_number() OVER (PARTITION BY token ORDER BY arrived_at, line_id, pos) AS n
  FROM tokens
)
SELECT line_id, pos, repeat(token, CAST(n AS INTEGER)) AS word, n AS cnt FROM counted
"""

LATEST_RUNNING_WORD_COUNTS_SQL = f"""
WITH {_TOKENS},
updates AS (
  SELECT token AS word, t AS timein, arrived_at, line_id, pos,
         row_number() OVER (PARTITION BY token ORDER BY arrived_at, line_id, pos) AS frequency
  FROM tokens
)
SELECT word, frequency, timein, r FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY timein DESC, arrived_at DESC, line_id DESC, pos DESC) AS r
  FROM updates WHERE length(word) > 1
) WHERE r = 1
"""

_WINDOW_COUNTS = f"""{_TOKENS},
wc AS (
  SELECT token AS word, t - ((t % 5000) + 5000) % 5000 AS window_start, count(*) AS cnt
  FROM tokens GROUP BY ALL
)"""

SOCKET_WINDOWED_WORD_COUNT_SQL = f"WITH {_WINDOW_COUNTS} SELECT word, window_start, cnt FROM wc"

TUMBLING_REDUCE_COUNTS_SQL = SOCKET_WINDOWED_WORD_COUNT_SQL

KAFKA_WORD_COUNT_SINK_SQL = f"""
WITH {_WINDOW_COUNTS}
SELECT word, window_start, cnt AS frequency, window_start + 5000 AS timein,
       'WC ' || word || ' ' || cnt || ' ' || (window_start + 5000) AS value
FROM wc WHERE length(word) > 1
"""

PATTERN_THREE_LETTER_WORDS_SQL = f"""
WITH {_WINDOW_COUNTS}
SELECT word, window_start, cnt, 'start' AS stage FROM wc WHERE length(word) = 3
"""

GLOBAL_WINDOW_SUM_SQL = f"""
WITH {_TOKENS}
SELECT t - ((t % 5000) + 5000) % 5000 AS window_start,
       first(token ORDER BY arrived_at, line_id, pos) AS word, count(*) AS cnt
FROM tokens GROUP BY 1
"""

GLOBAL_WINDOW_CONCAT_SQL = f"""
WITH {_TOKENS}
SELECT t - ((t % 5000) + 5000) % 5000 AS window_start,
       string_agg(token, '' ORDER BY arrived_at, line_id, pos) AS words, count(*) AS cnt
FROM tokens GROUP BY 1
"""

GLOBAL_WINDOW_LINES_SQL = """
WITH l AS (SELECT *, (epoch_us(arrived_at) // 1000) AS t FROM text_lines)
SELECT t - ((t % 1000) + 1000) % 1000 AS window_start, t - ((t % 1000) + 1000) % 1000 + 1000 AS window_end,
       list(value ORDER BY arrived_at, line_id) AS lines
FROM l GROUP BY 1, 2
"""

_SLIDING = f"""{_TOKENS},
sw AS (
  SELECT tokens.*, t - ((t % 1000) + 1000) % 1000 - 1000 * i AS window_start
  FROM tokens, range(5) AS r(i)
)"""

SLIDING_WORD_SUM_STAMPED_SQL = f"""
WITH {_SLIDING}
SELECT token AS word, window_start, count(*) AS frequency,
       first(t ORDER BY arrived_at, line_id, pos) AS time_in,
       strftime(epoch_ms(first(t ORDER BY arrived_at, line_id, pos)), '%Y-%m-%d %H:%M:%S') || ' | ' ||
       strftime(epoch_ms(window_start + 5000), '%Y-%m-%d %H:%M:%S') AS formatted_time_in
FROM sw GROUP BY token, window_start
"""

SLIDING_EVENT_SUM_SQL = f"""
WITH {_SLIDING}
SELECT token AS word, window_start + 5000 AS window_end, count(*) AS total FROM sw GROUP BY ALL
"""

WINDOW_JOIN_WORD_COUNTS_SQL = f"""
WITH {_TOKENS},
c AS (
  SELECT channel, token AS word, t - ((t % 5000) + 5000) % 5000 AS start, count(*) AS cnt
  FROM tokens GROUP BY ALL
),
s AS (SELECT DISTINCT window_start FROM (SELECT start - 5000 * i AS window_start FROM c, range(4) AS r(i)))
SELECT l.word, s.window_start, l.start AS left_start, r.start AS right_start, l.cnt + r.cnt AS total
FROM c l JOIN c r ON l.word = r.word AND l.channel = 1 AND r.channel = 2
JOIN s ON l.start + 4999 >= s.window_start AND l.start + 4999 < s.window_start + 20000
      AND r.start + 4999 >= s.window_start AND r.start + 4999 < s.window_start + 20000
"""

SESSION_COGROUP_WORD_COUNTS_SQL = f"""
WITH {_TOKENS},
rc AS (
  SELECT token AS word, channel, t,
         row_number() OVER (PARTITION BY channel, token ORDER BY arrived_at, line_id, pos) AS rc
  FROM tokens
),
gaps AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY word ORDER BY t) <= 3000 THEN 0 ELSE 1 END AS starts
  FROM rc
),
sess AS (
  SELECT *, sum(starts) OVER (PARTITION BY word ORDER BY t, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps
)
SELECT word, min(t) AS session_start, max(t) + 3000 AS session_end,
       count(*) FILTER (WHERE channel = 1) AS left_n, count(*) FILTER (WHERE channel = 2) AS right_n,
       CAST(sum(rc) AS BIGINT) AS total
FROM sess GROUP BY word, sid
"""

STRING_COLUMNS_SQL = r"""
SELECT line_id, lower(value) AS lower_value,
       regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
       contains(value, 'cool') AS has_cool, length(value) = 0 AS is_empty,
       CAST(length(value) AS INTEGER) AS n_chars, value || '#' || source_file AS tagged
FROM text_lines
"""

REGEX_COLUMNS_SQL = r"""
SELECT line_id,
       CASE WHEN value = '' THEN ['']
            WHEN regexp_full_match(value, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(value, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS pieces,
       regexp_replace(value, '\.|,|’s', '', 'g') AS stripped,
       regexp_matches(value, '^[0-9]') AS digit_start
FROM text_lines
"""

TRENDING_WORDS_SQL = f"""
WITH {_WORDS},
counts AS (
  SELECT CAST(floor((epoch_us(arrived_at) // 1000) / 600000) AS BIGINT) * 600000 AS s, word, count(*) AS cnt
  FROM words GROUP BY ALL
),
pairs AS (
  SELECT a.s, a.word, a.cnt, coalesce(b.cnt, 0) AS prev_cnt
  FROM counts a LEFT JOIN counts b ON b.word = a.word AND b.s = a.s - 600000
  WHERE a.s - 600000 IN (SELECT s FROM counts)
),
scored AS (SELECT *, (cnt - prev_cnt) * (cnt - prev_cnt) / (cnt + prev_cnt) AS score FROM pairs WHERE cnt > prev_cnt)
SELECT s AS window_start, row_number() OVER (PARTITION BY s ORDER BY score DESC, word) AS rank, word, cnt, prev_cnt, score
FROM scored QUALIFY rank <= 10
"""
