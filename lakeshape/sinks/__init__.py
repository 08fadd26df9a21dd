"""Writers: JSON Lines (plain, partitioned, dynamic partition overwrite), sample taps, key-value tables."""
