-- Ordered pairs of names with at least five holders of both and a confidence of 70%.
SELECT if_name, then_name, both_holders, both_holders / if_holders AS confidence,
    confidence / (then_holders / (SELECT count(*) FROM active)) AS lift
FROM name_pair
WHERE both_holders >= 5 AND 10 * both_holders >= 7 * if_holders
