"""Shopping cart jobs. Cart state is derived entirely from item add and remove events."""
