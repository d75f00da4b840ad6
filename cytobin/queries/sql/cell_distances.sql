-- uses: usable_vectors
SELECT representation, a.cell_id AS src, b.cell_id AS dst, list_distance(a.vector, b.vector) AS distance
FROM usable_vectors a JOIN usable_vectors b USING (representation) WHERE a.cell_id <> b.cell_id
