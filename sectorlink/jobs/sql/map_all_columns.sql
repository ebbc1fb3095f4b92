SELECT edition_id, row_no, cell(c1) AS c1, cell(c2) AS c2, cell(c3) AS c3, cell(c4) AS c4,
    cell(c5) AS c5, cell(c6) AS c6
FROM raw_bridge
