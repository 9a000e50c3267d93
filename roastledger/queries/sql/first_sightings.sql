-- uses: counted_sightings
FROM counted_sightings WHERE customer_id IS NOT NULL
