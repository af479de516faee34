-- Ingest status and complete-row count of every considered price file.
WITH f AS (
  SELECT path, body,
         regexp_extract(path, '^([^/]+)/csv/([^/]+)\.csv$', 1) AS exchange,
         regexp_extract(path, '^([^/]+)/csv/([^/]+)\.csv$', 2) AS stem
  FROM price_files),
c AS (
  SELECT f.path, f.body, f.exchange, upper(f.stem) AS ticker, e.priority
  FROM f JOIN exchanges e ON e.code = f.exchange
  WHERE f.stem <> '' AND e.priority IS NOT NULL),
h AS (
  SELECT *, list_transform(string_split(regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', ''), ','),
                           lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS header
  FROM c),
p AS (
  SELECT path, ticker, exchange, priority, header, body,
         coalesce(list_position(header, 'date'), 0) AS p_date,
         coalesce(list_position(header, 'open'), 0) AS p_open,
         coalesce(list_position(header, 'high'), 0) AS p_high,
         coalesce(list_position(header, 'low'), 0) AS p_low,
         coalesce(list_position(header, 'close'), 0) AS p_close,
         coalesce(list_position(header, 'volume'), 0) AS p_volume,
         coalesce(list_position(header, 'adj close'), list_position(header, 'adjusted close'),
                  list_position(header, 'adj_close'), list_position(header, 'close'), 0) AS p_adj
  FROM h),
l AS (
  SELECT path, ticker, exchange, priority, len(header) AS n_columns,
         p_date, p_open, p_high, p_low, p_close, p_volume, p_adj,
         unnest(string_split_regex(body, '\r?\n')) AS text,
         generate_subscripts(string_split_regex(body, '\r?\n'), 1) AS line_no
  FROM p),
d AS (
  SELECT *, string_split(text, ',') AS fs FROM l
  WHERE line_no > 1 AND regexp_replace(text, '\s+', '', 'g') <> ''),
cells AS (
  SELECT path, line_no, ticker, exchange, n_columns, len(fs) AS n_fields,
         p_date = 0 OR p_open = 0 OR p_high = 0 OR p_low = 0 OR p_close = 0 OR p_volume = 0 AS missing,
         CASE WHEN p_date > 0 THEN trim(fs[p_date]) END AS s_date,
         CASE WHEN p_open > 0 THEN trim(fs[p_open]) END AS s_open,
         CASE WHEN p_high > 0 THEN trim(fs[p_high]) END AS s_high,
         CASE WHEN p_low > 0 THEN trim(fs[p_low]) END AS s_low,
         CASE WHEN p_close > 0 THEN trim(fs[p_close]) END AS s_close,
         CASE WHEN p_adj > 0 THEN trim(fs[p_adj]) END AS s_adj,
         CASE WHEN p_volume > 0 THEN trim(fs[p_volume]) END AS s_volume
  FROM d),
parsed AS (
  SELECT path, line_no::INT AS line_no, ticker, exchange,
    CASE WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(s_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(s_date, '%d-%m-%Y')::DATE END AS date,
    CASE WHEN regexp_full_match(s_open, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN s_open::DOUBLE END AS open,
    CASE WHEN regexp_full_match(s_high, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN s_high::DOUBLE END AS high,
    CASE WHEN regexp_full_match(s_low, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN s_low::DOUBLE END AS low,
    CASE WHEN regexp_full_match(s_close, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN s_close::DOUBLE END AS close,
    CASE WHEN regexp_full_match(s_adj, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN s_adj::DOUBLE END AS adj_close,
    CASE WHEN regexp_full_match(s_volume, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN s_volume::DOUBLE END AS volume
  FROM cells),
stats AS (
  SELECT path, max(n_fields) > max(n_columns) AS too_many
  FROM cells GROUP BY path),
complete AS (
  SELECT path, count(*) FILTER (WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
                                AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL
                                AND volume IS NOT NULL) AS valid_rows
  FROM parsed GROUP BY path),
files AS (
  SELECT p.path, p.exchange, p.ticker, p.priority,
         (p.p_date = 0 OR p.p_open = 0 OR p.p_high = 0 OR p.p_low = 0 OR p.p_close = 0 OR p.p_volume = 0
          OR coalesce(s.too_many, FALSE)) AS invalid,
         coalesce(k.valid_rows, 0) AS valid_rows
  FROM p LEFT JOIN stats s USING (path) LEFT JOIN complete k USING (path)),
ranked AS (
  SELECT *, CASE WHEN invalid THEN 'invalid' WHEN valid_rows < 100 THEN 'short' END AS own,
         row_number() OVER (PARTITION BY ticker ORDER BY priority, path) AS pos
  FROM files),
firsts AS (
  SELECT *, min(CASE WHEN own IS NULL THEN pos END) OVER (PARTITION BY ticker) AS first_ok FROM ranked),
statuses AS (
  SELECT path, exchange, ticker, CASE WHEN NOT invalid THEN valid_rows END AS valid_rows,
         CASE WHEN pos = first_ok THEN 'kept' WHEN pos > first_ok THEN 'duplicate' ELSE own END AS status
  FROM firsts),
bars AS (
  SELECT ticker, date, arg_max(open, line_no)::FLOAT AS open, arg_max(high, line_no)::FLOAT AS high,
         arg_max(low, line_no)::FLOAT AS low, arg_max(close, line_no)::FLOAT AS close,
         arg_max(adj_close, line_no)::FLOAT AS adj_close, arg_max(volume, line_no)::FLOAT AS volume,
         arg_max(exchange, line_no) AS exchange
  FROM parsed
  WHERE path IN (SELECT path FROM statuses WHERE status = 'kept')
    AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
  GROUP BY ticker, date)
SELECT path, exchange, ticker, valid_rows, status FROM statuses
