"""Reading and writing tables, archive responses, place searches and CSV interchange."""
