-- uses: class_counts
SELECT * FROM class_counts
