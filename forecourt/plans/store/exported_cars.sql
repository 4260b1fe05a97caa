-- What a lossless export of the cars reads back.
SELECT * FROM cars
