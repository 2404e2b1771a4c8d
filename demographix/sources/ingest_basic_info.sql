-- The device table with empty text and NaN numbers as null.
SELECT uid, gender, nullif(city, '') AS city, nullif(prodName, '') AS prodName,
       CASE WHEN isnan(ramCapacity) THEN NULL ELSE ramCapacity END AS ramCapacity,
       CASE WHEN isnan(ramLeftRation) THEN NULL ELSE ramLeftRation END AS ramLeftRation,
       CASE WHEN isnan(romCapacity) THEN NULL ELSE romCapacity END AS romCapacity,
       CASE WHEN isnan(romLeftRation) THEN NULL ELSE romLeftRation END AS romLeftRation,
       nullif(color, '') AS color,
       CASE WHEN isnan(fontSize) THEN NULL ELSE fontSize END AS fontSize,
       nullif(ct, '') AS ct, nullif(carrier, '') AS carrier,
       CASE WHEN isnan(os) THEN NULL ELSE os END AS os
FROM user_basic_info
