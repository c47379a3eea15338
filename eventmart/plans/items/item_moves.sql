-- uses: item_place_stays
SELECT a.item_id, a.mx AS from_mx, b.mx AS to_mx, a.mx_type_id AS from_type,
       b.mx_type_id AS to_type, b.dt_from AS dt, a.stay_seconds
FROM item_place_stays a
JOIN item_place_stays b ON b.item_id = a.item_id AND b.stay_no = a.stay_no + 1
