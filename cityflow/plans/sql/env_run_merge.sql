SELECT * FROM @display_features({run_hours})
