WITH profiles AS (
    SELECT *, sum(n * n) OVER (PARTITION BY city) AS squares
    FROM ${city_model_counts}
    QUALIFY sum(n) OVER (PARTITION BY city) >= 10
), pairs AS (
    SELECT a.city, b.city AS other_city, sum(a.n * b.n) / sqrt(a.squares * b.squares) AS similarity
    FROM profiles a JOIN profiles b USING (make, model)
    WHERE a.city <> b.city
    GROUP BY a.city, b.city, a.squares, b.squares
)
SELECT city, (row_number() OVER best_first)::INTEGER AS rank_no, other_city, similarity
FROM pairs
WINDOW best_first AS (PARTITION BY city ORDER BY round(similarity, 9) DESC, other_city)
QUALIFY rank_no <= 3
