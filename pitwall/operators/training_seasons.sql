SELECT DISTINCT series, season FROM d_schedule WHERE season BETWEEN 2024 AND 2025
