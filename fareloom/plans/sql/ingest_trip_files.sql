-- uses: parsed_lines
SELECT file_name, line_no,
       try_cast(regexp_extract(file_name, '-(0[1-9]|1[0-2])\.csv$', 1) AS INT) AS file_month,
       try_cast(texts['vendorid'] AS BIGINT) AS vendorid,
       try_cast(texts['tpep_pickup_datetime'] AS TIMESTAMP) AS tpep_pickup_datetime,
       try_cast(texts['tpep_dropoff_datetime'] AS TIMESTAMP) AS tpep_dropoff_datetime,
       try_cast(texts['passenger_count'] AS DOUBLE) AS passenger_count,
       try_cast(texts['trip_distance'] AS DOUBLE) AS trip_distance,
       try_cast(texts['ratecodeid'] AS BIGINT) AS ratecodeid,
       texts['store_and_fwd_flag'] AS store_and_fwd_flag,
       try_cast(texts['pulocationid'] AS BIGINT) AS pulocationid,
       try_cast(texts['dolocationid'] AS BIGINT) AS dolocationid,
       try_cast(texts['payment_type'] AS BIGINT) AS payment_type,
       try_cast(texts['fare_amount'] AS DOUBLE) AS fare_amount,
       try_cast(texts['extra'] AS DOUBLE) AS extra,
       try_cast(texts['mta_tax'] AS DOUBLE) AS mta_tax,
       try_cast(texts['tip_amount'] AS DOUBLE) AS tip_amount,
       try_cast(texts['tolls_amount'] AS DOUBLE) AS tolls_amount,
       try_cast(texts['improvement_surcharge'] AS DOUBLE) AS improvement_surcharge,
       try_cast(texts['total_amount'] AS DOUBLE) AS total_amount,
       try_cast(texts['airport_fee'] AS DOUBLE) AS airport_fee
FROM parsed_lines
WHERE readable AND line_no <> 1
