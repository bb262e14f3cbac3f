SELECT governorate_key, governorate AS governorate_name, region_name FROM numbered_governorates
