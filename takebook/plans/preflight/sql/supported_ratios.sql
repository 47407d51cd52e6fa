SELECT place, ratio, split_part(ratio, ':', 1)::INTEGER AS ratio_width,
       split_part(ratio, ':', 2)::INTEGER AS ratio_height
FROM (VALUES (1, '1280:720'), (2, '720:1280'), (3, '960:960'), (4, '1104:832'), (5, '832:1104'), (6, '1584:672'))
    AS offered (place, ratio)
