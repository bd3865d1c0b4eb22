-- Flares with their exact strength in units of class A1, if the class is valid.
SELECT *,
    CASE WHEN class_type SIMILAR TO '[ABCMX]\d+(\.\d+)?'
        THEN try_cast(class_type[2:] AS DECIMAL(30, 20))
            * [1, 10, 100, 1000, 10000][strpos('ABCMX', flare_class)]::DECIMAL(5) END AS strength,
    strength::DOUBLE / 1e8 AS flux
FROM stage_flares
