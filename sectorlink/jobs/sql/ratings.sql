SELECT edition_id, row_no, cell(isic) AS isic, cell(ocde_class) AS ocde_class FROM raw_classes
