-- One row per well-formed LIN line of each distinct inbound payload.
WITH f AS (SELECT DISTINCT InboundFileKey, Plaintext FROM inbound_files)
, l AS (SELECT InboundFileKey,
               list_filter(list_transform(string_split(Plaintext, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                           lambda x: length(x) > 0) AS lines FROM f)
, d AS (SELECT InboundFileKey, CASE WHEN starts_with(lines[1], 'HDR|') THEN string_split(lines[1], '|')[2] END AS doc_type,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM l)
, p AS (SELECT *, string_split(line, '|') AS parts FROM d WHERE starts_with(line, 'LIN|'))
SELECT InboundFileKey, doc_type, CAST(line_no AS INT) AS line_no, TRY_CAST(parts[2] AS INT) AS seq, parts[3] AS location,
       TRY_CAST(parts[4] AS BIGINT) AS quantity, upper(trim(parts[5])) AS unit
FROM p WHERE len(parts) = 5 AND regexp_matches(parts[2], '^[+-]?[0-9]+$') AND regexp_matches(parts[4], '^[+-]?[0-9]+$')
  AND TRY_CAST(parts[2] AS INT) IS NOT NULL AND TRY_CAST(parts[4] AS BIGINT) IS NOT NULL
