SELECT file_name, record_no, column_no, header_name,
       if(text IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, text)
           AS cell
FROM (SELECT DISTINCT file_name, record_no FROM {export_cells} WHERE record_no > 0)
JOIN (SELECT file_name, column_no, text AS header_name FROM {export_cells} WHERE record_no = 0)
    USING (file_name)
LEFT JOIN {export_cells} USING (file_name, record_no, column_no)
