-- Each car's split and fold, from the MD5 of its id.
SELECT car_id, (('0x' || left(md5(car_id::VARCHAR), 8))::BIGINT % 100)::INTEGER AS split_bucket,
       CASE WHEN split_bucket < 70 THEN 'train' WHEN split_bucket < 85 THEN 'validation' ELSE 'test' END
           AS split_name,
       if(split_bucket < 70, split_bucket % 5, NULL) AS fold
FROM cars
