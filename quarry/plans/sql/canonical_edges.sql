SELECT DISTINCT least(src, dst) AS node_a, greatest(src, dst) AS node_b
FROM friendships
