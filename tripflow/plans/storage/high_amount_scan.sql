SELECT * FROM trips WHERE total_amount > 100
