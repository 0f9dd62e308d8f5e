-- needs: sales_clean
-- Customer groups that buy bikes, by the profit of one more accessory with every tenth bike.
WITH s AS (
    SELECT *, product_category = 'Bikes' AS bike, sub_category IN ('Helmets', 'Fenders', 'Bottles and Cages') AS accessory
    FROM sales_clean WHERE quantity > 0 AND cost IS NOT NULL
), g AS (
    SELECT country, age_band, customer_gender, fsum(quantity) FILTER (bike) AS bike_units,
           coalesce(fsum(quantity) FILTER (accessory), 0) AS accessory_units,
           (fsum(revenue) FILTER (accessory) - fsum(cost) FILTER (accessory)) / accessory_units AS profit_per_accessory
    FROM s GROUP BY ALL HAVING count(*) FILTER (bike) > 0
)
SELECT country, age_band, customer_gender, bike_units, accessory_units, accessory_units / bike_units AS accessories_per_bike,
       profit_per_accessory, 0.1 * bike_units * profit_per_accessory AS extra_profit,
       rank() OVER (ORDER BY 0.1 * bike_units * profit_per_accessory DESC NULLS LAST)::INT AS profit_rank
FROM g
