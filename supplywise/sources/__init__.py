"""Reading raw ERP tables, policy tables and saved artifacts; publishing outputs."""
