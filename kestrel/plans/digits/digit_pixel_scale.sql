-- Valid digit images (label 0-9, height*width pixel values) scaled by 1/255 with one-hot labels.
SELECT image_id, label, list_transform(pixels, lambda x: CAST(x / 255.0 AS FLOAT)) AS scaled,
       list_transform(range(10), lambda i: CAST(i = label AS INTEGER)) AS one_hot
FROM digit_images
WHERE label IS NOT NULL AND label BETWEEN 0 AND 9 AND len(pixels) = height * width
