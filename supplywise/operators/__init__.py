"""DataFrame -> DataFrame transformations over staged ERP tables."""
