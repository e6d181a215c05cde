-- Item rows whose place id names no stored place.
SELECT item_id, place_id FROM timeline_item t
WHERE place_id IS NOT NULL AND lower(place_id) NOT IN (SELECT lower(place_id) FROM place WHERE place_id IS NOT NULL)
