-- The first five device rows ordered by every column, nulls first.
SELECT CAST(row_number() OVER (ORDER BY uid NULLS FIRST, gender NULLS FIRST, city NULLS FIRST,
         prodName NULLS FIRST, ramCapacity NULLS FIRST, ramLeftRation NULLS FIRST,
         romCapacity NULLS FIRST, romLeftRation NULLS FIRST, color NULLS FIRST,
         fontSize NULLS FIRST, ct NULLS FIRST, carrier NULLS FIRST, os NULLS FIRST) AS INTEGER) AS rank,
       *
FROM user_basic_info
ORDER BY rank LIMIT 5
