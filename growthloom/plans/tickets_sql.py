"""DuckDB SQL equivalents of the basket and store queries."""

UNITS = ", ".join(
    f"coalesce(sum(item_count) FILTER (item_name = '{item}'), 0)::BIGINT AS {item}"
    for item in ("burger", "fries", "salad", "shake")
)

TICKET_TABLES = f"""
    timed AS (
        SELECT *, CASE WHEN strftime(try_cast(order_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                            = order_timestamp THEN try_cast(order_timestamp AS TIMESTAMP) END AS ordered_at
        FROM ticket_lines
    ),
    usable AS (SELECT * FROM timed WHERE location_id IS NOT NULL AND ordered_at IS NOT NULL),
    baskets AS (
        SELECT ticket_id, min(location_id) AS location_id, hour(min(ordered_at))::INT AS order_hour, {UNITS}
        FROM usable GROUP BY ticket_id
    ),
    measured AS (
        SELECT *, [(burger - c[1]) ** 2 + (fries - c[2]) ** 2 + (salad - c[3]) ** 2 + (shake - c[4]) ** 2
                   + (order_hour - c[5]) ** 2
                   FOR c IN [[0, 1, 0, 2, 7], [1, 1, 1, 0, 13], [3, 3, 0, 2, 20]]] AS distances
        FROM baskets
    ),
    tagged AS (
        SELECT * EXCLUDE (distances), list_position(distances, list_min(distances)) - 1 AS segment
        FROM measured
    ),
    stores AS (SELECT list(DISTINCT location_id ORDER BY location_id) FROM baskets)"""

TICKET_LINE_AUDIT = f"""
    WITH {TICKET_TABLES},
    audited AS (
        SELECT ticket_id, count(*) AS n_lines, count(item_name) - count(DISTINCT item_name) AS repeated_items,
               count(*) FILTER (item_name IS NULL OR item_name NOT IN ('burger', 'fries', 'salad', 'shake'))
                   AS off_menu_lines,
               count(*) FILTER (ordered_at IS NULL) AS bad_time_lines,
               count(*) FILTER (location_id IS NULL) AS no_store_lines,
               greatest(count(DISTINCT ordered_at), 1) - 1 AS extra_times,
               greatest(count(DISTINCT location_id), 1) - 1 AS extra_stores
        FROM timed GROUP BY ticket_id
    )
    SELECT * FROM audited
    WHERE greatest(repeated_items, off_menu_lines, bad_time_lines, no_store_lines, extra_times, extra_stores)
          > 0"""

STORE_DIRECTORY = """
    SELECT location_id, lat, lon, count(*) AS n_lines, count(DISTINCT ticket_id) AS n_tickets
    FROM ticket_lines WHERE location_id IS NOT NULL AND isfinite(lat) AND isfinite(lon) GROUP BY ALL"""

STORE_INDICATORS = """
    WITH tickets AS (
        SELECT ticket_id, list(location_id) AS named, max(location_id) AS decoded_store,
               (SELECT coalesce(list(DISTINCT location_id ORDER BY location_id), [])
                FROM ticket_lines WHERE location_id IS NOT NULL) AS stores
        FROM ticket_lines GROUP BY ticket_id
    )
    SELECT ticket_id, [list_contains(named, store)::INT FOR store IN stores] AS indicators, decoded_store
    FROM tickets"""

BASKET_FEATURES = f"""
    WITH {TICKET_TABLES}
    SELECT * EXCLUDE (levels), [(store = location_id)::INT FOR store IN levels] AS store_flags
    FROM (SELECT *, (FROM stores) AS levels FROM baskets)"""

TICKET_SEGMENT_PROFILE = f"""
    WITH {TICKET_TABLES},
    segments AS (
        SELECT segment, count(*) AS n_tickets, (FROM stores) AS levels,
               [avg(burger), avg(fries), avg(salad), avg(shake), avg(order_hour)] AS means
        FROM tagged GROUP BY segment
    ),
    cells AS (SELECT segment, n_tickets, unnest(levels) AS location_id FROM segments)
    SELECT segment, unnest(['burger', 'fries', 'salad', 'shake', 'hour']) AS attribute,
           unnest(means) AS amount, n_tickets
    FROM segments
    UNION ALL
    SELECT segment, 'store_' || location_id, count(ticket_id), n_tickets
    FROM cells LEFT JOIN tagged USING (segment, location_id) GROUP BY ALL"""

DOMINANT_SEGMENT = f"""
    WITH {TICKET_TABLES},
    leaders AS (
        SELECT location_id, segment, count(*) AS n_tickets,
               (sum(count(*)) OVER (PARTITION BY location_id))::BIGINT AS store_tickets
        FROM tagged GROUP BY 1, 2 QUALIFY rank() OVER (PARTITION BY location_id ORDER BY count(*) DESC) = 1
    ),
    positions AS (
        SELECT location_id, lat, lon FROM usable WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, lat, lon) = 1
    )
    SELECT * FROM leaders LEFT JOIN positions USING (location_id)"""

SEGMENT_HOUR_MIX = f"""
    WITH {TICKET_TABLES}
    SELECT segment, order_hour, count(*) AS n_tickets,
           count(*) / sum(count(*)) OVER (PARTITION BY segment) AS hour_share
    FROM tagged GROUP BY 1, 2"""
