-- Every feed line decoded and split into unquoted fields; broken quoting gives no fields.
-- uses: feed_columns
WITH decoded AS (
    SELECT *,
        CASE WHEN source_table = 'sales_target'
            THEN array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], '')
            -- Where UTF-8 is broken, each sequence is decoded on its own, as far as it goes.
            ELSE coalesce(try(decode(line_bytes)), array_to_string([
                coalesce(try(decode(unhex(bytes))), chr(65533))
                FOR bytes IN regexp_extract_all(
                    hex(line_bytes),
                    '(C[2-F]|D.|E0[AB].|ED[89].|E[1-CEF][89AB].)([89AB].)?'
                    '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..'
                )
            ], ''))
        END || ',' AS line
    FROM feed_line
    WHERE source_table IN (SELECT source_table FROM feed_columns)
)
SELECT source_table, file_name, line_no, line_no <> 1 AND octet_length(line_bytes) > 0 AS is_data,
    CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)+')
        THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ]
        ELSE []
    END AS fields
FROM decoded
