"""DuckDB SQL equivalents of the :mod:`quilate.queries.pages` queries that need no HTML parser."""

_IS_PAGE = r"regexp_matches(path, '\.[hH][tT][mM][lL]?$')"

HTML_FIND_FILES = f"""
SELECT path, octet_length(content) AS size_bytes
FROM site_files
WHERE {_IS_PAGE} AND EXISTS (
    FROM unnest(['/sites', '/sites/portal', '/archive', '/sites/comun/marca.png', '/missing'])
        requests (name)
    WHERE starts_with(path || '/', name || '/')
)
"""

HTML_DECODE = f"""
SELECT path,
    CASE WHEN utf8 IS NOT NULL THEN 'utf-8' WHEN content IS NOT NULL THEN 'latin-1' END AS encoding,
    coalesce(utf8, array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '')) AS html
FROM (SELECT *, try(decode(content)) AS utf8 FROM site_files WHERE {_IS_PAGE})
"""

HTML_OUTPUT_PATHS = rf"""
WITH names AS (
    SELECT path, n,
        regexp_replace(path, '\.[^.]*$', if(n = 1, '_ok', '_ok_' || n) || '\0') AS name
    FROM site_files, range(1, 1000) numbers (n)
    WHERE {_IS_PAGE}
)
SELECT path, arg_min(name, n) FILTER (name NOT IN (SELECT path FROM site_files)) AS output_path
FROM names
GROUP BY path
"""

ASSET_DATA_URIS = rf"""
SELECT path,
    CASE lower(regexp_extract(path, '\.[A-Za-z]*$'))
        WHEN '.png' THEN 'image/png'
        WHEN '.jpg' THEN 'image/jpeg'
        WHEN '.jpeg' THEN 'image/jpeg'
        WHEN '.gif' THEN 'image/gif'
        WHEN '.svg' THEN 'image/svg+xml'
        WHEN '.webp' THEN 'image/webp'
        WHEN '.bmp' THEN 'image/bmp'
        WHEN '.ico' THEN 'image/vnd.microsoft.icon'
        ELSE 'application/octet-stream'
    END AS mime,
    octet_length(content) AS size_bytes,
    'data:' || mime || ';base64,' || to_base64(content) AS data_uri
FROM site_files
WHERE content IS NOT NULL AND NOT {_IS_PAGE}
"""
