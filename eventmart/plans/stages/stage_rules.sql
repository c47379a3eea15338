SELECT stage::BIGINT AS stage, priority
FROM (VALUES (9, 1), (8, 2), (7, 3), (3, 4), (6, 5), (5, 6), (4, 7), (2, 8), (1, 9))
    t(stage, priority)
