SELECT * EXCLUDE (outcome) FROM ({include typed_postings}) WHERE outcome = 'kept'
