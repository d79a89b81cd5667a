-- Last fuel and toll card of every plate, either list.
SELECT coalesce(f.plate, t.plate) AS plate, f.fuel_card, t.toll_card
FROM (SELECT plate, fuel_card FROM fuel_card_list
      QUALIFY row_number() OVER (PARTITION BY plate ORDER BY row_no DESC) = 1) f
FULL OUTER JOIN (SELECT plate, toll_card FROM toll_card_list
      QUALIFY row_number() OVER (PARTITION BY plate ORDER BY row_no DESC) = 1) t
  ON f.plate IS NOT DISTINCT FROM t.plate
