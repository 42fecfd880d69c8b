SELECT * EXCLUDE (entitykind) FROM ${business_contacts} WHERE entitykind = 'store'
