"""SQL fragments (DuckDB dialect) shared by the checking statements of several jobs.

``FIXED_MODEL_SCORING`` scores a CTE ``docs(rid, text)`` with the fixed model
exactly as it is defined: the known token vectors are summed per component,
divided by the token count and dotted with the coefficients.
"""

MODEL_TERMS = (
    "list_filter(regexp_extract_all(lower({text}), '[a-z0-9_]+'), lambda t: NOT list_contains([{stop_words}], t))"
)

FIXED_MODEL_SCORING = """
  tok AS (SELECT rid, """ + MODEL_TERMS.replace("{text}", "text") + """ AS terms FROM docs WHERE text IS NOT NULL),
  hits AS (SELECT x.rid, w.vector
           FROM (SELECT rid, unnest(terms) AS word FROM tok) x JOIN word_vectors w ON x.word = w.word),
  sums AS (SELECT rid, i, sum(CAST(vector[i] AS DOUBLE)) AS s FROM hits, range(1, 101) r(i) GROUP BY rid, i),
  dots AS (SELECT rid, sum(s * coefficients[i]) AS d FROM sums, classifier GROUP BY rid),
  verdict AS (
    SELECT tok.rid,
           1 / (1 + exp(-(c.intercept + CASE WHEN len(tok.terms) > 0 THEN coalesce(d.d, 0) / len(tok.terms)
                                            ELSE 0 END))) AS probability,
           c.threshold
    FROM tok CROSS JOIN classifier c LEFT JOIN dots d ON d.rid = tok.rid),
  scored AS (SELECT rid, probability, CASE WHEN probability > threshold THEN 1.0 ELSE 0.0 END AS polarity
             FROM verdict)"""

# Raw-topic records decoded like the scorer: data's seven fields as text, nulls when undecodable.
RAW_DECODED = """
  raw_text AS (SELECT *, try(decode(value)) AS v FROM raw_messages),
  raw_obj AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
                             AND json_type(v, '$.data') = 'OBJECT' THEN v END AS obj FROM raw_text),
  decoded AS (
    SELECT topic, "partition", "offset", "timestamp", obj,
           json_extract_string(obj, '$.data.document_type') AS document_type,
           json_extract_string(obj, '$.data.document_id') AS document_id,
           json_extract_string(obj, '$.data.parent_document_id') AS parent_document_id,
           json_extract_string(obj, '$.data.user_id') AS user_id,
           json_extract_string(obj, '$.data.username') AS username,
           json_extract_string(obj, '$.data.document_text') AS document_text,
           json_extract_string(obj, '$.data.document_time') AS document_time
    FROM raw_obj)"""

# Scored-topic records that are JSON objects, with their flat fields as text.
SCORED_DECODED = """
  scored_text AS (SELECT *, try(decode(value)) AS v FROM scored_messages),
  scored_obj AS (SELECT * FROM scored_text WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
  flat AS (
    SELECT "partition", "offset", "timestamp", v,
           json_extract_string(v, '$.document_type') AS document_type,
           json_extract_string(v, '$.document_id') AS document_id,
           json_extract_string(v, '$.parent_document_id') AS parent_document_id,
           json_extract_string(v, '$.user_id') AS user_id,
           json_extract_string(v, '$.username') AS username,
           json_extract_string(v, '$.document_text') AS document_text,
           json_extract_string(v, '$.document_time') AS document_time,
           CAST(trunc(TRY_CAST(json_extract_string(v, '$.polarity') AS DOUBLE)) AS BIGINT) AS polarity_int
    FROM scored_obj)"""

STRICT_TIME = (
    "CASE WHEN regexp_full_match({t}, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END"
)

NAMED_POLARITY = (
    "CASE WHEN polarity_int = 1 THEN 'positive' WHEN polarity_int = 0 THEN 'negative' "
    "ELSE CAST(polarity_int AS VARCHAR) END"
)

# Lenient export time: yyyy-MM-dd, space or T, HH:mm:ss, optional fraction, optional Z or +-HH:MM (UTC if none).
LENIENT_TIME = (
    "CASE WHEN regexp_full_match({t}, '(\\d{4}-\\d{2}-\\d{2})[ T](\\d{2}:\\d{2}:\\d{2})(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?') "
    "THEN try_strptime(regexp_extract({t}, '^(\\d{4}-\\d{2}-\\d{2})', 1) || ' ' "
    "|| regexp_extract({t}, '[ T](\\d{2}:\\d{2}:\\d{2})', 1) || '.' "
    "|| rpad(coalesce(nullif(regexp_extract({t}, '\\.(\\d{1,6})', 1), ''), ''), 6, '0') "
    "|| CASE WHEN regexp_extract({t}, '(Z|[+-]\\d{2}:\\d{2})$', 1) IN ('', 'Z') THEN '+00:00' "
    "ELSE regexp_extract({t}, '([+-]\\d{2}:\\d{2})$', 1) END, '%Y-%m-%d %H:%M:%S.%f%z') END"
)

# Label text to an integer: trimmed, an optionally signed digit run, optionally followed by .digits.
CAST_LABEL = (
    "CASE WHEN regexp_full_match(regexp_replace({p}, '^\\s+|\\s+$', '', 'g'), '[+-]?\\d+(\\.\\d*)?') "
    "THEN TRY_CAST(regexp_extract(regexp_replace({p}, '^\\s+|\\s+$', '', 'g'), '^([+-]?\\d+)', 1) AS INTEGER) END"
)
