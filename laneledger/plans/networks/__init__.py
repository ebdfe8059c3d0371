"""Graph jobs over cities connected by lanes and shippers connected by shared payers."""
