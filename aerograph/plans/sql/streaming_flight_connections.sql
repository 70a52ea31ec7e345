WITH airports AS (
    SELECT id, code FROM graph_vertices WHERE labelV = 'airport'
), flown AS (
    SELECT DISTINCT f.flight_id, e.src, e.dst, f.departs_at, f.arrives_at
    FROM flights f
    JOIN graph_edges e ON e.id = f.route_id AND e.labelE = 'route'
    WHERE f.arrives_at > f.departs_at
      AND f.received_at BETWEEN f.departs_at AND f.departs_at + INTERVAL 6 HOURS
)
SELECT
    one.flight_id AS first_flight,
    two.flight_id AS second_flight,
    a.code AS airportCode,
    b.code AS stepAirportCode,
    c.code AS destAirportCode,
    one.departs_at,
    two.arrives_at
FROM flown one
JOIN flown two ON two.src = one.dst
    AND two.departs_at BETWEEN one.arrives_at + INTERVAL 45 MINUTES AND one.arrives_at + INTERVAL 6 HOURS
JOIN airports a ON a.id = one.src
JOIN airports b ON b.id = one.dst
JOIN airports c ON c.id = two.dst AND c.code = 'SEA'
WHERE a.id != b.id AND a.id != c.id AND b.id != c.id
