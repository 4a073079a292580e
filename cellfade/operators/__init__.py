"""DataFrame transforms: cleaning, rates, and the skew-safe building blocks used by every job."""
