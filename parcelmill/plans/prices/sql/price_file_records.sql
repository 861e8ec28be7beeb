-- The records of the price files as text. A semicolon separates two fields where an even number
-- of quotes comes before it.
WITH pieces AS (
    SELECT
        file_name, line_no,
        unnest(string_split(line_text, ';')) AS piece,
        generate_subscripts(string_split(line_text, ';'), 1) AS n
    FROM price_extract_lines
    WHERE line_no = 3 OR line_no > 3 AND line_text <> ''
), marked AS (
    SELECT
        *,
        coalesce(sum(len(piece) - len(replace(piece, '"', ''))) OVER (
            PARTITION BY file_name, line_no ORDER BY n
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) % 2 = 0 AS opens
    FROM pieces
), placed AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY file_name, line_no ORDER BY n) AS place FROM marked
), fields AS (
    SELECT
        file_name, line_no, place,
        string_agg(piece, ';' ORDER BY n) AS raw,
        CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS text
    FROM placed
    GROUP BY file_name, line_no, place
), named AS (
    SELECT
        file_name, f.line_no, lower(h.text) AS name,
        CASE WHEN f.text NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN f.text END AS value
    FROM fields f LEFT JOIN (FROM fields WHERE line_no = 3) h USING (file_name, place)
    WHERE f.line_no > 3
)
SELECT
    file_name,
    line_no,
    bool_or(name IS NULL) AS too_long,
    max(value) FILTER (name = 'auftr.geb.') AS ekpnr,
    max(value) FILTER (name = 'verf.') AS verf,
    max(value) FILTER (name = 'teiln.') AS teiln,
    max(value) FILTER (name = 'rv-nr') AS rv_nr,
    max(value) FILTER (name = 'pl') AS pl,
    max(value) FILTER (name = 'material') AS material,
    max(value) FILTER (name = 'betrag') AS betrag,
    max(value) FILTER (name = 'gueltig_ab_l') AS gueltig_ab_l,
    max(value) FILTER (name = 'gueltig_bis_l') AS gueltig_bis_l,
    max(value) FILTER (name = 'gueltig_ab_r') AS gueltig_ab_r,
    max(value) FILTER (name = 'gueltig_bis_r') AS gueltig_bis_r,
    max(value) FILTER (name = 'bemerkung') AS bemerkung
FROM named
GROUP BY file_name, line_no
