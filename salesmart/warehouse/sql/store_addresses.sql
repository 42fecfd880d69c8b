SELECT * EXCLUDE (entitykind) FROM ${business_addresses} WHERE entitykind = 'store'
