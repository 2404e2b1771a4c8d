-- Memory columns of every device row, gaps filled with whole-table means.
SELECT uid,
       coalesce(ramCapacity, (SELECT avg(ramCapacity) FROM user_basic_info)) AS ramCapacity,
       coalesce(ramLeftRation, (SELECT avg(ramLeftRation) FROM user_basic_info)) AS ramLeftRation,
       coalesce(romCapacity, (SELECT avg(romCapacity) FROM user_basic_info)) AS romCapacity,
       coalesce(romLeftRation, (SELECT avg(romLeftRation) FROM user_basic_info)) AS romLeftRation
FROM user_basic_info
