-- uses: bulk_load
SELECT *, true AS is_stamped FROM bulk_load
