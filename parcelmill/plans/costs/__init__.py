"""Cost to serve by account, customer and customer group."""
