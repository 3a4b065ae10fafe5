-- uses: free_text_cells
SELECT pos, field, kind, n_elements FROM free_text_cells WHERE kind NOT IN ('string', 'null')
