SELECT target, string_split(lower(replace(column_list, ' ', '')), ',') AS names, string_split(type_list, ',') AS types
FROM target_tables WHERE len(names) = len(types)
