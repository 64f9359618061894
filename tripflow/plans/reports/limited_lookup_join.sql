SELECT * FROM trips JOIN (SELECT * FROM zones ORDER BY locationid LIMIT 50) ON locationid = pulocationid
