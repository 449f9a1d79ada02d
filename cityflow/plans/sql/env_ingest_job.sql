SELECT * FROM @display_features({upserted_hours})
