SELECT DISTINCT market, program_id FROM markets
