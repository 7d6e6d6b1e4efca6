"""The load rules as DuckDB SQL, for the ``..._SQL`` queries that define each job's expected output.

The tests run those reference queries on the same tables and compare the results with Spark's. They
favour simplicity over scalability and are not executed by any job.
"""

IS_THEFT = "lower(type) = 'theft'"
IN_SQUARE = "lat BETWEEN 43 AND 44 AND lon BETWEEN -80 AND -79"
IN_SCOPE = f"{IS_THEFT} AND {IN_SQUARE}"
IN_CALENDAR = "occurred_at >= 1199145600 AND occurred_at < 1640995200"
HIGH_WATER_MARK = (
    "(SELECT coalesce(max(loaded_until), 1) FROM load_ledger WHERE success)"
)
WINDOW_START = "occurred_at - ((occurred_at - 1514764800) % 432000 + 432000) % 432000"
OCCURRED_TIMESTAMP = "try(make_timestamp(occurred_at * 1000000))"
DATE_KEY = f"try_cast(strftime({OCCURRED_TIMESTAMP}, '%Y%m%d') AS INT)"
HAS_THREE_ADDRESS_PARTS = "len(string_split(address, ',')) = 3"
POSTAL_PREFIX = "upper(left(replace(string_split(address, ',')[2], ' ', ''), 3))"

WITHIN_LENGTH_LIMITS = """
    greatest(length(rtrim(manufacturer_name, ' ')), length(rtrim(manufacturer_slug, ' ')),
             length(rtrim(manufacturer_short_name, ' '))) <= 50
    AND greatest(0, length(rtrim(manufacturer_company_url, ' ')),
                 length(rtrim(address_city, ' ')), length(rtrim(address_country, ' '))) <= 255
    AND length(rtrim(address_postal, ' ')) <= 3"""
IS_LOADABLE = f"({IN_CALENDAR} AND {WITHIN_LENGTH_LIMITS})"


def normalise_text(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def extract_address_part(position: int) -> str:
    whitespace = r"[\p{Z}\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace(string_split(address, ',')[{position}], '^{whitespace}|{whitespace}$', '', 'g')"


def haversine_km(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({other_lat} - {lat}) / 2) ** 2
        + cos(radians({lat})) * cos(radians({other_lat}))
          * sin(radians({other_lon} - {lon}) / 2) ** 2)))"""


def extract_json_value(document: str, path: str, sql_type: str) -> str:
    """Build SQL that extracts ``path`` as ``sql_type``, or null if its JSON type is incompatible."""
    integer_types = "'BIGINT', 'UBIGINT'"
    compatible_types = {
        "INT": integer_types,
        "BIGINT": integer_types,
        "DOUBLE": f"{integer_types}, 'DOUBLE'",
    }
    return f"""CASE WHEN json_type({document}, '{path}') IN ({compatible_types.get(sql_type, repr(sql_type))})
               THEN try_cast(json_extract_string({document}, '{path}') AS {sql_type}) END"""


CALENDAR_CTE = """calendar AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS day, year(day)::INT AS num_year,
           month(day)::INT AS num_month_in_year,
           (week(day) - week(date_trunc('month', day)) + 1)::INT AS num_week_in_month
    FROM generate_series(DATE '2008-01-01', DATE '2021-12-31', INTERVAL 1 DAY) AS days(day))"""

THEFTS_CTE = """thefts AS (
    SELECT * FROM fact_bike
    QUALIFY title IS NULL OR occurred_at IS NULL
            OR row_number() OVER (PARTITION BY title, occurred_at ORDER BY id) = 1)"""


def first_reports(condition: str = IN_SCOPE) -> str:
    return f"""first_reports AS (
        SELECT * FROM incidents WHERE {condition} AND title IS NOT NULL AND occurred_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY title, occurred_at ORDER BY arrival_no) = 1)"""


RUN_WINDOWS_CTE = r"""run_windows AS (
    SELECT run_id, run_seconds - days_back * 86400::BIGINT + 0 * time_delta AS loaded_from,
           loaded_from + time_delta * 86400::BIGINT AS loaded_until
    FROM (SELECT *, CASE WHEN regexp_full_match(execution_date,
                     '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                 THEN epoch(try_strptime(
                     replace(regexp_replace(execution_date, '\.\d+', ''), 'Z', '+00:00'),
                     '%Y-%m-%dT%H:%M:%S%z'))::BIGINT END AS run_seconds
          FROM load_runs))"""

LOAD_GAPS_CTE = """loads AS (SELECT * FROM load_ledger WHERE success AND loaded_until > loaded_from),
gaps AS (
    SELECT a.loaded_until AS gap_from, min(later.loaded_from) AS gap_until
    FROM loads a JOIN loads later ON later.loaded_from > a.loaded_until
    ANTI JOIN loads b ON b.loaded_from <= a.loaded_until AND a.loaded_until < b.loaded_until
    GROUP BY 1)"""

DETAILS_CTE = "details AS (SELECT DISTINCT api_url, bikes FROM bike_details)"

MANUFACTURERS_CTE = f"""makers AS (
    SELECT {normalise_text("lookup_name")} AS lookup_key, * FROM manufacturer_catalog
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY lookup_name) = 1)"""

VALIDATED_REPORTS_CTE = f"""{DETAILS_CTE}, {MANUFACTURERS_CTE}, screened AS (
    SELECT i.*, m.manufacturer.name AS manufacturer_name,
           m.manufacturer.company_url AS manufacturer_company_url,
           m.manufacturer.frame_maker AS manufacturer_frame_maker,
           m.manufacturer.description AS manufacturer_description,
           m.manufacturer.short_name AS manufacturer_short_name,
           m.manufacturer.slug AS manufacturer_slug,
           d.bikes.frame_model AS model, d.bikes.year AS model_year,
           CASE WHEN len(d.bikes.frame_colors) = list_count(d.bikes.frame_colors)
                THEN coalesce(array_to_string(d.bikes.frame_colors, ','), '') END AS model_color,
           CASE WHEN {HAS_THREE_ADDRESS_PARTS} THEN {extract_address_part(1)} END AS address_city,
           CASE WHEN {HAS_THREE_ADDRESS_PARTS} THEN {POSTAL_PREFIX} END AS address_postal,
           CASE WHEN {HAS_THREE_ADDRESS_PARTS} THEN {extract_address_part(3)} END AS address_country,
           p.latitude AS address_lat, p.longitude AS address_lon,
           d.bikes.manufacturer_name AS given_manufacturer, m.lookup_key,
           CASE WHEN i.source.api_url IS NOT NULL AND d.api_url IS NULL THEN 'missing_key'
                WHEN given_manufacturer IS NULL OR model_color IS NULL THEN 'null_value'
                WHEN m.manufacturer.name IS NULL THEN 'unknown_manufacturer'
                WHEN address_postal IS NULL THEN 'bad_address'
                WHEN title IS NULL OR occurred_at IS NULL OR updated_at IS NULL
                THEN 'null_required' END AS reason
    FROM incidents i
    LEFT JOIN details d ON d.api_url = i.source.api_url
    LEFT JOIN makers m ON m.lookup_key = {normalise_text("d.bikes.manufacturer_name")}
    LEFT JOIN postal_areas p ON p.postal = CASE WHEN {HAS_THREE_ADDRESS_PARTS} THEN {POSTAL_PREFIX} END
    WHERE {IN_SCOPE})"""

LANDING_COLUMNS = """
    title, COLUMNS('^manufacturer_'), model, model_year, model_color, description, address_city,
    address_postal, address_lat, address_lon, address_country, occurred_at, updated_at"""


def accepted(condition: str = "true") -> str:
    """Build CTEs that select the first valid report per theft among those matching ``condition``."""
    return f"""{VALIDATED_REPORTS_CTE}, accepted AS (
        SELECT * FROM screened WHERE reason IS NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY title, occurred_at ORDER BY arrival_no) = 1)"""


def build_landing_query(condition: str) -> str:
    """Build CTEs for the landing table after loading the accepted reports matching ``condition``."""
    return f"""{accepted(condition)}, newly_landed AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY arrival_no)
                          + (SELECT greatest(max(id), 0) FROM landed_bikes) AS id)
        FROM accepted ANTI JOIN landed_bikes USING (title, occurred_at)
    ), landing AS (SELECT * FROM landed_bikes UNION ALL BY NAME SELECT * FROM newly_landed)"""


def new_facts(landed_query: str) -> str:
    """Build CTEs for the facts added by staging and publishing ``landed_query``, with natural keys."""
    return f"""staged AS (
        SELECT row_number() OVER (ORDER BY id) AS id, title, occurred_at, model,
               {DATE_KEY} AS date_key, manufacturer_name, address_postal AS postal
        FROM ({landed_query}) WHERE {IS_LOADABLE}
    ), new_facts AS (
        SELECT * REPLACE (id + (SELECT greatest(max(id), 0) FROM fact_bike) AS id)
        FROM staged ANTI JOIN fact_bike USING (title, occurred_at))"""


PENDING = f"SELECT * FROM landed_bikes WHERE occurred_at >= {HIGH_WATER_MARK}"

PAGE_REPORTS_CTE = f"""documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_pages
), elements AS (
    SELECT page_id, fetched_at, unnest(reports) AS report,
           (generate_subscripts(reports, 1) - 1)::INT AS position
    FROM (SELECT *, json_extract(document, '$.incidents[*]') AS reports FROM documents)
), page_reports AS (
    SELECT *, {extract_json_value("report", "$.id", "BIGINT")} AS id,
           {extract_json_value("report", "$.title", "VARCHAR")} AS title,
           {extract_json_value("report", "$.description", "VARCHAR")} AS description,
           {extract_json_value("report", "$.address", "VARCHAR")} AS address,
           {extract_json_value("report", "$.occurred_at", "BIGINT")} AS occurred_at,
           {extract_json_value("report", "$.updated_at", "BIGINT")} AS updated_at,
           {extract_json_value("report", "$.source.api_url", "VARCHAR")} AS api_url,
           {extract_json_value("report", "$.type", "VARCHAR")} AS type,
           {extract_json_value("report", "$.lat", "DOUBLE")} AS lat,
           {extract_json_value("report", "$.lon", "DOUBLE")} AS lon
    FROM elements WHERE json_type(report) = 'OBJECT')"""

RESPONSES_CTE = f"""answered AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS answer
    FROM lookup_responses WHERE status = 200
), bike_responses AS (
    SELECT response_id, request,
           list_has_all(json_keys(answer, '$.bikes'),
                        ['manufacturer_name', 'frame_model', 'year', 'frame_colors']) AS usable,
           {extract_json_value("answer", "$.bikes.manufacturer_name", "VARCHAR")} AS manufacturer_name,
           {extract_json_value("answer", "$.bikes.frame_model", "VARCHAR")} AS frame_model,
           {extract_json_value("answer", "$.bikes.year", "INT")} AS year,
           CASE WHEN json_type(answer, '$.bikes.frame_colors') = 'ARRAY'
                THEN [{extract_json_value("colour", "$", "VARCHAR")}
                      FOR colour IN json_extract(answer, '$.bikes.frame_colors[*]')]
           END AS frame_colors
    FROM answered WHERE kind = 'bike'
), maker_responses AS (
    SELECT response_id, request,
           list_has_all(json_keys(answer, '$.manufacturer'), ['name', 'company_url',
                        'frame_maker', 'description', 'short_name', 'slug']) AS usable,
           {extract_json_value("answer", "$.manufacturer.name", "VARCHAR")} AS name,
           {extract_json_value("answer", "$.manufacturer.company_url", "VARCHAR")} AS company_url,
           {extract_json_value("answer", "$.manufacturer.frame_maker", "BOOLEAN")} AS frame_maker,
           {extract_json_value("answer", "$.manufacturer.description", "VARCHAR")} AS description,
           {extract_json_value("answer", "$.manufacturer.short_name", "VARCHAR")} AS short_name,
           {extract_json_value("answer", "$.manufacturer.slug", "VARCHAR")} AS slug
    FROM answered WHERE kind = 'manufacturer')"""

LANDED_FROM_DOCUMENTS = f"""{PAGE_REPORTS_CTE}, {RESPONSES_CTE}, newest AS (
    SELECT max(response_id) FROM answered GROUP BY kind, request
), landed_from_documents AS (
    SELECT page_id, position, title, occurred_at, updated_at, m.name AS manufacturer_name,
           m.company_url AS manufacturer_company_url, m.short_name AS manufacturer_short_name,
           m.slug AS manufacturer_slug, frame_model AS model, year AS model_year,
           coalesce(array_to_string(frame_colors, ','), '') AS model_color,
           {extract_address_part(1)} AS address_city, {POSTAL_PREFIX} AS address_postal,
           {extract_address_part(3)} AS address_country, latitude AS address_lat, longitude AS address_lon
    FROM page_reports
    JOIN bike_responses b ON b.request = api_url
    JOIN maker_responses m ON m.request = b.manufacturer_name
    LEFT JOIN postal_areas ON postal = {POSTAL_PREFIX}
    WHERE {IN_SCOPE} AND {HAS_THREE_ADDRESS_PARTS} AND json_exists(report, '$.description')
      AND b.usable AND b.response_id IN (FROM newest)
      AND m.usable AND m.response_id IN (FROM newest)
      AND title IS NOT NULL AND occurred_at IS NOT NULL AND updated_at IS NOT NULL
      AND m.name IS NOT NULL AND len(frame_colors) = list_count(frame_colors)
    QUALIFY row_number() OVER (PARTITION BY title, occurred_at ORDER BY page_id, position) = 1)"""
